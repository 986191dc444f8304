"""bcrypt column functions, evaluated on the executors using the system ``libcrypt``.

Passwords and hashes are never logged or included in error messages.
"""

from __future__ import annotations

import ctypes
import functools
import hmac
import os
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Valid range of the cost factor, the base-2 logarithm of the number of rounds.
MIN_COST = 4
MAX_COST = 30

# Hash format: '$2a$', a two-digit cost, '$', a 22-character salt and a 31-character digest.
HASH_PATTERN = r"\A\$2a\$(0[4-9]|[12][0-9]|30)\$[./A-Za-z0-9]{53}\z"
SCHEME = b"$2a$"
SALT_BYTES = 16
MAX_PASSWORD_BYTES = 72

_LIBRARY_NAMES = ("libcrypt.so.1", "libcrypt.so.2")
_WORK_AREA_BYTES = 32_768

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def validate_cost(cost: int) -> None:
    if not MIN_COST <= cost <= MAX_COST:
        raise ValueError(
            f"the bcrypt cost must be from {MIN_COST} to {MAX_COST}, not {cost}"
        )


def is_hashable(password: Column) -> Column:
    """Return false if the password is null or contains U+0000, where bcrypt would truncate it."""
    return F.coalesce(~password.contains(F.char(F.lit(0))), F.lit(False))


def is_well_formed(pw_hash: Column) -> Column:
    return F.coalesce(pw_hash.rlike(HASH_PATTERN), F.lit(False))


def extract_prefix(pw_hash: Column) -> Column:
    return F.substring(pw_hash, 1, 7)


def extract_cost(pw_hash: Column) -> Column:
    """Return the cost factor, or null if the hash is malformed."""
    return F.when(is_well_formed(pw_hash), F.substring(pw_hash, 5, 2).try_cast("int"))


def extract_salt(pw_hash: Column) -> Column:
    """Return the salt, or null if the hash is malformed."""
    return F.when(is_well_formed(pw_hash), F.substring(pw_hash, 8, 22))


def hash_password(password: Column, cost: Column) -> Column:
    """Hash the password with a new random salt; return null if the password or cost is invalid.

    The result is nondeterministic, so materialize it before using it more than once.
    """
    is_valid = is_hashable(password) & cost.between(MIN_COST, MAX_COST)
    hash_udf = F.arrow_udf(_hash_batches, "string").asNondeterministic()
    return hash_udf(F.when(is_valid, _encode_password(password)), cost)


def matches(password: Column, pw_hash: Column) -> Column:
    """Verify the password against the hash. Never returns null; a malformed hash yields false."""
    is_verifiable = is_hashable(password) & is_well_formed(pw_hash)
    return F.arrow_udf(_verify_batches, "boolean")(
        F.when(is_verifiable, _encode_password(password)), pw_hash
    )


def _encode_password(password: Column) -> Column:
    """Encode the password as bytes, truncated to bcrypt's 72-byte limit."""
    return F.substring(password.cast("binary"), 1, MAX_PASSWORD_BYTES)


def _hash_batches(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    libcrypt = _LibCrypt()
    for passwords, costs in batches:
        hashes = [
            (
                None
                if password is None
                else libcrypt.crypt(password, libcrypt.new_setting(cost))
            )
            for password, cost in zip(passwords.to_pylist(), costs.to_pylist())
        ]
        yield pa.array(hashes, pa.string())


def _verify_batches(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    libcrypt = _LibCrypt()

    # Active accounts submit the same password repeatedly, so cache to hash it once per task.
    @functools.lru_cache(maxsize=65_536)
    def verify_password(password: bytes, pw_hash: str) -> bool:
        expected = pw_hash.encode()
        return hmac.compare_digest(libcrypt.crypt(password, expected), expected)

    for passwords, hashes in batches:
        results = [
            password is not None and verify_password(password, pw_hash)
            for password, pw_hash in zip(passwords.to_pylist(), hashes.to_pylist())
        ]
        yield pa.array(results, pa.bool_())


class _LibCrypt:
    """ctypes wrapper for the two reentrant libxcrypt functions that bcrypt needs."""

    def __init__(self) -> None:
        library = self._load()
        char_p, c_int = ctypes.c_char_p, ctypes.c_int
        self._crypt = library.crypt_rn
        self._crypt.argtypes = [char_p, char_p, ctypes.c_void_p, c_int]
        self._gensalt = library.crypt_gensalt_rn
        self._gensalt.argtypes = [char_p, ctypes.c_ulong, char_p, c_int, char_p, c_int]
        self._crypt.restype = self._gensalt.restype = char_p
        self._work_area = ctypes.create_string_buffer(_WORK_AREA_BYTES)

    @staticmethod
    def _load() -> ctypes.CDLL:
        for name in _LIBRARY_NAMES:
            try:
                library = ctypes.CDLL(name)
            except OSError:
                continue
            if hasattr(library, "crypt_gensalt_rn"):
                return library
        raise RuntimeError("bcrypt needs libxcrypt (libcrypt.so) on every executor")

    def new_setting(self, cost: int) -> bytes:
        salt = os.urandom(SALT_BYTES)
        return self._checked(
            self._gensalt(
                SCHEME, cost, salt, SALT_BYTES, self._work_area, _WORK_AREA_BYTES
            )
        )

    def crypt(self, password: bytes, setting: bytes) -> bytes:
        return self._checked(
            self._crypt(password, setting, self._work_area, _WORK_AREA_BYTES)
        )

    @staticmethod
    def _checked(result: bytes | None) -> bytes:
        if result is None:
            raise RuntimeError("this executor's libcrypt does not support bcrypt")
        return result
