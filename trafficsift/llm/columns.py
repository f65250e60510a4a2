"""Column expressions and join helpers shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
LAST_ID = 2**63 - 1

COPIES_PER_SALT = 20_000
MAX_SALTED_TEXTS = 200_000


def document_text() -> Column:
    """Return the document text, replacing null with an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def document_order() -> Column:
    """Return the document id as a sort key, with nulls last."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID))


def document_key() -> Column:
    """Return a key that sorts by id and distinguishes documents with duplicate or null ids."""
    return F.struct(
        document_order().alias("id"), F.xxhash64(document_text()).alias("text_hash")
    )


def text_digest() -> Column:
    """Return the SHA-256 digest of the text, which identifies exact duplicates."""
    return F.unhex(F.sha2(document_text(), 256))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_count(pattern: str = WORD) -> Column:
    """Count the words in the document."""
    return F.regexp_count(document_text(), F.lit(pattern)).cast("long")


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the id's CRC32 assigns the document to this fold. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even inside higher-order functions."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def index_range(count: Column) -> Column:
    """Return the indices 0 to ``count - 1``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def enrich_documents(
    docs: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Add columns derived from a left join with ``lookup_df``, which has one row per ``key``.

    ``build_columns`` receives the matching row as a struct, or null if there is no match. The
    lookup columns stay nested in that struct, so their names cannot collide with those in ``docs``.
    """
    key_col = unique_column_name(docs, "key")
    struct_col = unique_column_name(docs, "facts")
    packed = lookup_df.select(
        F.col("key").alias(key_col), F.struct("*").alias(struct_col)
    )
    joined = docs.withColumn(key_col, key).join(packed, key_col, "left")
    return joined.withColumns(dict(build_columns(F.col(struct_col)))).drop(
        key_col, struct_col
    )


def enrich_by_digest(
    docs: DataFrame,
    lookup_df: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Run :func:`enrich_documents` with :func:`text_digest` as the join key, salting hot keys.

    ``lookup_df`` must be materialized and have an ``n_copies`` column.

    Adaptive query execution detects skew by compressed size, and duplicates compress to almost
    nothing. Duplicates of a frequent text are therefore salted by id, and its lookup row is
    replicated for each salt. The number of copies per salt scales with the corpus, so at most
    :data:`MAX_SALTED_TEXTS` texts are salted; only their digests are broadcast.
    """
    n_docs, max_copies = lookup_df.agg(F.sum("n_copies"), F.max("n_copies")).first()
    copies_per_salt = max(COPIES_PER_SALT, (n_docs or 0) / MAX_SALTED_TEXTS)
    if (max_copies or 0) <= copies_per_salt:
        return enrich_documents(docs, text_digest(), lookup_df, build_columns)

    def salted_key(digest: Column, salt: Column) -> Column:
        return F.struct(digest.alias("digest"), F.zeroifnull(salt).alias("salt"))

    n_salts = F.ceil(F.col("n_copies") / copies_per_salt)
    salt_col = unique_column_name(docs, "salt")
    hot_keys = F.broadcast(
        lookup_df.where(n_salts > 1).select("key", n_salts.alias("n_salts"))
    )
    id_hash = F.xxhash64(document_order())
    docs = enrich_documents(
        docs,
        text_digest(),
        hot_keys,
        lambda row: {salt_col: F.pmod(id_hash, row["n_salts"])},
    )
    lookup_df = lookup_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    lookup_df = lookup_df.withColumn("key", salted_key(F.col("key"), F.col("salt")))
    return enrich_documents(
        docs, salted_key(text_digest(), F.col(salt_col)), lookup_df, build_columns
    ).drop(salt_col)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
