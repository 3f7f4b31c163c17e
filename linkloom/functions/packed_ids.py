"""Binary encoding that halves page id size in shuffles, as Spark's codec cannot compress hex."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, length, lit, lower, unhex, when

_DIGEST_BYTES = 16

# Appended to non-digest ids so that they are always longer than a packed digest.
_PADDING = bytes(_DIGEST_BYTES + 1)


def pack_ids(ids: Column) -> Column:
    """Encode ids as binary. Any string is a valid id, and distinct ids never collide."""
    is_digest = ids.rlike(rf"\A[0-9a-f]{{{2 * _DIGEST_BYTES}}}\z")
    padded = concat(ids.cast("binary"), lit(_PADDING))
    return when(is_digest, unhex(ids)).otherwise(padded)


def unpack_ids(packed_ids: Column) -> Column:
    """Decode the output of `pack_ids` back to string ids."""
    num_bytes = length(packed_ids)
    unpadded = packed_ids.substr(lit(1), num_bytes - len(_PADDING)).cast("string")
    return when(num_bytes == _DIGEST_BYTES, lower(F.hex(packed_ids))).otherwise(
        unpadded
    )
