"""Bcrypt password hashing, the only calculation here with no built-in Spark function.

Hashing uses the ``bcrypt`` package, falling back to the system's ``libcrypt`` if it is not
installed. Rows are passed to the UDF in Arrow batches.
"""

import base64
import ctypes
import secrets
import string
import sys
from collections.abc import Callable
from math import ceil

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subferry.operators.sampling import get_shuffle_partitions

# The work factor (log2 of the iteration count) used by the web application's database.
BCRYPT_COST = 6

# Bcrypt reads at most 72 bytes of a password and encodes its 128-bit salt with a custom base64 alphabet.
_PASSWORD_BYTES = 72
_SALT_BYTES = 16
_SALT_ALPHABET = "./" + string.ascii_uppercase + string.ascii_lowercase + string.digits
_FROM_BASE64 = bytes.maketrans(
    f"{_SALT_ALPHABET[2:]}+/".encode(), _SALT_ALPHABET.encode()
)

# Pickle this module by value so executors do not need subferry installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def load_bcrypt() -> Callable[[bytes, bytes], bytes]:
    """Return a function that hashes a password with a bcrypt salt, or with an existing hash for verification."""
    try:
        from bcrypt import hashpw
    except ImportError:
        hashpw = ctypes.CDLL("libcrypt.so.1").crypt
        hashpw.argtypes = [ctypes.c_char_p, ctypes.c_char_p]
        hashpw.restype = ctypes.c_char_p

    def hash_password(password: bytes, salt: bytes) -> bytes:
        if b"\0" in password[:_PASSWORD_BYTES]:
            raise ValueError(
                "a password holds a NUL byte, at which bcrypt would stop reading it"
            )
        hashed = hashpw(password[:_PASSWORD_BYTES], salt)
        if not hashed or not hashed.startswith(b"$2a$"):
            raise RuntimeError(
                "libcrypt cannot make bcrypt hashes here; install the bcrypt package on the executors"
            )
        return hashed

    return hash_password


def _generate_salt(cost: int) -> bytes:
    salt = base64.b64encode(secrets.token_bytes(_SALT_BYTES)).translate(
        _FROM_BASE64, b"="
    )
    return f"$2a${cost:02d}$".encode() + salt


def with_password_hash(
    df: DataFrame, input_col: str, output_col: str, cost: int = BCRYPT_COST
) -> DataFrame:
    """Add ``output_col``, a randomly salted bcrypt hash of ``input_col``, which must not be null.

    Hashing is CPU-bound on little data, so the partition count is set explicitly to stop AQE from coalescing
    partitions. The count is a multiple of the core count, so no core is idle during the last wave of tasks.
    """
    if not 4 <= cost <= 31:
        raise ValueError("the bcrypt cost must be from 4 to 31")

    @F.pandas_udf("string")
    def hash_passwords(passwords: pd.Series) -> pd.Series:
        bcrypt = load_bcrypt()
        return passwords.map(
            lambda password: bcrypt(password.encode(), _generate_salt(cost)).decode()
        )

    cores = df.sparkSession.sparkContext.defaultParallelism
    # Partition by a hash: after a join on the raw column, Spark would skip the shuffle and coalesce small partitions.
    partitioned_df = df.repartition(
        cores * ceil(get_shuffle_partitions(df.sparkSession) / cores),
        F.xxhash64(input_col),
    )
    return partitioned_df.withColumn(
        output_col, hash_passwords.asNondeterministic()(input_col)
    )
