"""Safe partition values for any city name that a feed may send.

The city name is used as the partition value unless it is empty, too long or invalid. Such a city
is partitioned by its hash instead, with the original name stored in the `city_text` data column.
"""

from __future__ import annotations

from collections.abc import Sequence

CITY_TEXT_COLUMN = "city_text"

_DIGEST_PREFIX = "~sha256~"
# Directory names allow 255 bytes, including "city=". Each character Spark escapes takes three.
_MAX_PARTITION_VALUE_BYTES = 250
_ESCAPED_CHARS_PATTERN = r"[\x01-\x1f\x22#%\x27*/:=?\[\\\]^{\x7f]"
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_IS_UNSAFE_PARTITION_VALUE_SQL = f"""(
    city IN ('', '{_HIVE_DEFAULT_PARTITION}') OR startswith(city, '{_DIGEST_PREFIX}')
    OR contains(city, chr(0)) OR NOT is_valid_utf8(city)
    OR 3 * octet_length(city) > {_MAX_PARTITION_VALUE_BYTES}
        AND octet_length(city) + 2 * regexp_count(city, r'{_ESCAPED_CHARS_PATTERN}') > {_MAX_PARTITION_VALUE_BYTES})"""

CITY_PARTITION_SQL = f"if({_IS_UNSAFE_PARTITION_VALUE_SQL}, concat('{_DIGEST_PREFIX}', sha2(city, 256)), city)"
CITY_TEXT_SQL = f"if({_IS_UNSAFE_PARTITION_VALUE_SQL}, city, NULL)"


def build_city_projections(columns: Sequence[str]) -> dict[str, list[str]]:
    """Map the filters for plain and hashed partitions to select lists that yield the city name.

    A downstream city filter on the union of both projections still prunes partitions.
    """
    is_hashed = f"coalesce(startswith(city, '{_DIGEST_PREFIX}'), false)"
    plain_exprs = [f"`{name}`" for name in columns]
    restored_exprs = [
        f"{CITY_TEXT_COLUMN} AS city" if name == "`city`" else name
        for name in plain_exprs
    ]
    return {f"NOT {is_hashed}": plain_exprs, is_hashed: restored_exprs}
