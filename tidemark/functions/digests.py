"""Payload fingerprints in the forms an object store uses as tags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# MD5 of zero bytes; the multipart tag of an empty payload is this plus "-0".
EMPTY_MD5 = "d41d8cd98f00b204e9800998ecf8427e"
# Default part size of multipart uploads (8 MiB).
DEFAULT_PART_SIZE = 8 * 1024 * 1024


def md5_hex(content: Column) -> Column:
    """Lower-case hex MD5 of the bytes as stored."""
    return F.md5(content)


def n_parts(content: Column, part_size: int) -> Column:
    """Number of ``part_size`` parts a payload is cut into (0 when empty)."""
    size = F.length(content).cast("long")
    return ((size + F.lit(part_size - 1)) / F.lit(part_size)).cast("long").cast("int")


def multipart_etag(content: Column, part_size: int = DEFAULT_PART_SIZE, plain_md5: Column | None = None) -> Column:
    """MD5 of the concatenated raw part digests, then ``-<part count>``.

    Parts are consecutive byte ranges of ``part_size`` bytes. A single-part
    payload reuses the plain digest when given, so it is hashed only once more.
    """
    parts = n_parts(content, part_size)
    plain = plain_md5 if plain_md5 is not None else F.md5(content)
    part_digests = F.transform(
        F.sequence(F.lit(0), parts - 1),
        lambda i: F.md5(content.substr(i * F.lit(part_size) + 1, F.lit(part_size))),
    )
    digest = (F.when(parts == 0, F.lit(EMPTY_MD5))
              .when(parts == 1, F.md5(F.unhex(plain)))
              .otherwise(F.md5(F.unhex(F.array_join(part_digests, "")))))
    return F.concat(digest, F.lit("-"), parts.cast("string"))


def unquote(tag: Column) -> Column:
    """Drop one leading and one trailing double quote when both are present."""
    quoted = tag.startswith('"') & tag.endswith('"') & (F.length(tag) >= 2)
    return F.when(quoted, tag.substr(F.lit(2), F.length(tag) - 2)).otherwise(tag)


def tag_kind(tag: Column) -> Column:
    """``multipart`` when the unquoted tag contains ``-``, else ``md5``."""
    return F.when(tag.contains("-"), F.lit("multipart")).otherwise(F.lit("md5"))


def tag_differs(tag: Column, md5: Column, multipart: Column) -> Column:
    """Whether an unquoted tag disagrees with the payload's digest of the tag's form."""
    return F.when(tag.contains("-"), tag != multipart).otherwise(tag != md5)
