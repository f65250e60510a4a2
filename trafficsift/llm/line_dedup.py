"""Remove exact and near-duplicate lines across a corpus. Runs entirely in the JVM.

Lines are compared by word-level edit similarity, as in Lee et al., "Deduplicating Training Data
Makes Language Models Better" (2022). Candidates are generated by prefix filtering. An edit changes
at most three of a line's word trigrams. Each line uses its rarest n-grams as blocking keys, one
more than its allowed edits can change, so by the pigeonhole principle similar lines share a bucket.

Frequencies are estimated from a sample, which misses most repeated phrases in a large corpus. Each
line therefore gets a few spare keys and drops that many of its largest buckets once the actual
sizes are known. This prevents a short quoted phrase from making the line a candidate.

The keys are larger than the text, so they are shuffled in batches and without a payload. A line
stays in a small bucket only if its signature (word count and word bitmap) is compatible with
another member's. Large buckets are merged by minimum node ID, so a cluster of near duplicates needs
only a few rows per line, regardless of how many keys it shares.

Lines that quote the same passage or follow the same template, such as log lines, can fill a bucket
without being similar. These buckets are subdivided by rarest words, with no loss of recall.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficsift.llm.columns import (
    enrich_documents,
    document_key,
    document_text,
    index_range,
    let,
)
from trafficsift.llm.linking import (
    MAX_OUTSIDERS,
    cluster_candidates,
    build_shared_buckets,
)
from trafficsift.llm.workspace import workspace
from trafficsift.operators.joins import lookup
from trafficsift.session import configured
from trafficsift.sources.scratch import materialize

_WORD = r"(?U)\w+"
_RUN_WORDS = 3
# Enough to drop the n-grams of one ten-word phrase or two six-word phrases.
_SPARE_KEYS = 8

# Word and bucket frequencies are estimated from a sample. This affects performance, not results.
_SAMPLE_SHARE = 0.01
_MIN_SAMPLE_LINES = 20_000
_MAX_SAMPLE_LINES = 1_000_000
_WORD_SLOTS = 1 << 15
_MAX_FREQUENT_BUCKETS = 100_000

_LINES_PER_SLICE = 100_000
_MAX_SLICES = 8

# Larger buckets may be oversized, so they use pivots and rare words to avoid comparing all pairs.
_MAX_SCREENED_ROWS = MAX_OUTSIDERS
_WORD_BITS = tuple(f"word_bits_{n}" for n in range(4))

# A key's top byte holds the frequency level of its words; the remaining bits hold their hash.
_HASH_BITS = 56
# XOR mask applied before adding each word, so that an n-gram's hash depends on word order.
_FLIPPED_BITS = 0x15555555555555
# Number of low bits used as the bucket ID. Collisions add candidates but never lose any.
_BUCKET_BITS = 40
# Parquet settings that bit-pack integers.
_BIT_PACKING = {"parquet.writer.version": "v2", "parquet.enable.dictionary": "false"}

_FEW_EDITS = 64
# Number of bits needed for any Unicode code point.
_CODE_BITS = 21

# Spark guards against subqueries that depend on array elements. The lookup table subqueries don't.
_SUBQUERY_TABLES = {
    "spark.sql.analyzer.allowSubqueryExpressionsInLambdasOrHigherOrderFunctions": "true"
}

LookupTable = Callable[[Column], Column]


def dedup_lines(docs: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """Deduplicate the lines in ``text``, keeping the first of each cluster of similar lines.

    Two lines match if their normalised words have an edit similarity of at least
    ``min_similarity``, defined as ``1 - word edit distance / word count of the longer line``. The
    first occurrence by id and position is kept for each connected component. Adds ``n_lines`` and
    ``n_lines_removed``.

    Lines without words are always kept, null text stays null, and text with every line removed
    becomes empty. Lines are compared in full, regardless of length. Duplicate rows count as one
    document, so they keep the same lines; documents with equal ids are ordered by text hash.
    """
    with workspace(docs.sparkSession) as persist:
        occurrences = materialize(_explode_lines_with_words(docs).drop("line"))
        lines = occurrences.groupBy("node").agg(
            F.min("place").alias("first"), F.count("*").alias("n_places")
        )
        lines = materialize(lines)
        members = _build_candidate_buckets(docs, occurrences.count(), min_similarity)
        forms = materialize(
            _load_normalised_lines(docs, lines.join(members, "node", "left_semi"))
        )
        signatures = _build_signatures(_explode_word_codes(forms))
        signatures = materialize(
            signatures.join(lines.select("node", "n_places"), "node")
        )
        # On ties, prefer the node that is the merged bucket's ID, so a cluster gets several pivots.
        pivot_priority = 2 * F.col("n_places") + (
            F.col("node") == F.col("bucket")
        ).cast("int")
        clusters = cluster_candidates(
            build_shared_buckets(
                lookup(members, signatures, "node", how="inner"), pivot_priority
            ),
            verify=lambda pairs: _similar(
                _filter_pairs_by_signature(pairs, signatures, min_similarity),
                forms,
                min_similarity,
            ),
            may_link=_signatures_compatible("a", "b", min_similarity),
            subdivide=lambda oversized: _bucket_by_rare_words(
                oversized, forms, min_similarity
            ),
        )
        duplicates = persist(_find_duplicate_lines(occurrences, lines, clusters))
    return enrich_documents(
        docs, document_key(), duplicates, lambda row: _remove_lines(row["line_numbers"])
    )


def normalise_line(line: Column) -> Column:
    """Tokenise a line into lowercase words made of letters, digits and underscores."""
    return F.regexp_extract_all(F.lower(line), F.lit(_WORD), 0)


def ngram_blocking_keys(
    line: Column,
    min_similarity: float,
    commonness: bytes = b"\0",
    stock: Sequence[int] = (0,),
) -> Column:
    """Return blocking keys for the line's rarest word n-grams. Similar lines always share a key.

    A line has one n-gram per word. Consider the rarest n-gram that two similar lines share: every
    rarer one in either line must be changed by an edit, so it falls within the selected prefix.
    Matching a longer line allows more edits, but only insertions, which change one n-gram fewer and
    so stay within the same bound. Low thresholds use shorter n-grams so edits cannot change all.

    ``commonness`` holds a frequency level of at most 42 for each word hash slot. Recall does not
    depend on the levels, but accurate ones keep buckets small. The same applies to ``stock``, a
    bitmap of n-grams treated as frequent regardless of their words, such as boilerplate phrases.
    """
    return _rarest_ngram_keys(_word_hashes(line), min_similarity, commonness, stock)


def _rarest_ngram_keys(
    hashes: Column,
    min_similarity: float,
    commonness: bytes,
    stock: Sequence[int] = (0,),
    spark: SparkSession | None = None,
    n_spare: int = 0,
) -> Column:
    ngram_size = _ngram_size(min_similarity)
    padding = F.lit(max(commonness) << _HASH_BITS).cast("long")
    n_words = F.size(hashes)
    frequency_lookup = _build_lookup_table(
        [level << _HASH_BITS for level in commonness], spark
    )
    bitmap_lookup = _build_lookup_table(stock, spark)

    def extend_ngrams(ngrams: Column, words: Column) -> Column:
        return F.zip_with(
            ngrams, words, lambda ngram, word: ngram.bitwiseXOR(_FLIPPED_BITS) + word
        )

    def build_ngrams(padded: Column) -> Column:
        shifted = [F.slice(padded, n + 1, n_words) for n in range(ngram_size)]
        return reduce(extend_ngrams, shifted or [F.array(padding)])

    def rank_frequent_last(key: Column) -> Column:
        bits = bitmap_lookup(F.shiftright(key, 6))
        is_frequent = F.getbit(bits, key.bitwiseAND(63).cast("int")) == 1
        return F.when(is_frequent, key).otherwise(key.bitwiseOR(-1 << 63))

    words = F.transform(
        hashes, lambda word_hash: frequency_lookup(word_hash) + word_hash
    )
    ngrams = let(
        F.concat(F.array_repeat(padding, ngram_size // 2), words, F.array(padding)),
        build_ngrams,
    )
    n_keys = _prefix_length(n_words, min_similarity) + n_spare
    keys = F.slice(F.sort_array(F.transform(ngrams, rank_frequent_last)), 1, n_keys)
    # A line too short to allow even one insertion only matches lines with identical words.
    requires_exact_match = _allowed_edits(n_words + 1, min_similarity) < 1
    keys = F.when(requires_exact_match, F.array(F.xxhash64(hashes))).otherwise(keys)
    return F.array_distinct(
        F.transform(keys, lambda key: key.bitwiseAND((1 << _BUCKET_BITS) - 1))
    )


def _edits_per_word(min_similarity: float) -> float:
    return 1 - min_similarity + 1e-6


def _ngram_size(min_similarity: float) -> int:
    return max(
        n for n in range(_RUN_WORDS + 1) if n * _edits_per_word(min_similarity) < 1
    )


def _prefix_length(n_words: Column, min_similarity: float) -> Column:
    """Return one more than the number of n-grams that a line's allowed edits can change."""
    changed_fraction = _ngram_size(min_similarity) * _edits_per_word(min_similarity)
    return F.floor(n_words * changed_fraction).cast("int") + 1


def _build_lookup_table(
    numbers: Sequence[int], spark: SparkSession | None
) -> LookupTable:
    """Return a function that indexes into ``numbers`` using the low bits of a position.

    Given a session configured with :data:`_SUBQUERY_TABLES`, the values reach tasks through a
    scalar subquery. Otherwise they are a literal, which Spark retains in every plan description.
    """
    if spark:
        table = pa.table({"entries": pa.array([numbers], pa.list_(pa.int64()))})
        entries = spark.createDataFrame(table).scalar()
    else:
        entries = F.split(F.lit(",".join(map(str, numbers))), ",").cast("array<long>")
    return lambda position: entries[position.bitwiseAND(len(numbers) - 1)]


def _build_frequency_sketch(sample: DataFrame) -> bytes:
    """Return the bit length of the word count in each hash slot."""
    words = sample.select(F.explode("words").alias("word"))
    counts = dict(words.groupBy(F.col("word") % _WORD_SLOTS).count().collect())
    return bytes(counts.get(slot, 0).bit_length() for slot in range(_WORD_SLOTS))


def _word_hash(word: Column) -> Column:
    """Hash a word, reserving two bits so n-gram sums cannot overflow into the frequency byte."""
    return F.shiftrightunsigned(F.xxhash64(word), 64 - _HASH_BITS + 2)


def _word_hashes(line: Column) -> Column:
    return F.transform(normalise_line(line), _word_hash)


def _frequent_buckets(sample: DataFrame, keys: Column) -> DataFrame:
    """Return the sample's top repeated buckets, with their quantised size and minimum node ID."""
    buckets = sample.select("node", F.explode(keys).alias("bucket")).groupBy("bucket")
    counts = buckets.agg(F.count("*").alias("count"), F.min("node").alias("least"))
    repeated = counts.where(F.col("count") > 1)
    top_buckets = repeated.orderBy(F.desc("count"), "bucket").limit(
        _MAX_FREQUENT_BUCKETS
    )
    return top_buckets.select("bucket", _quantise_bucket_size(F.col("count")), "least")


def _quantise_bucket_size(n_rows: Column) -> Column:
    """Quantise a bucket's size on a log2 scale, so that a cluster's buckets get the same value."""
    return F.log2(n_rows).cast("int").alias("fullness")


def _build_bitmap(buckets: DataFrame) -> list[int]:
    """Build a bitmap of signed 64-bit integers, allocating at least 32 bits and setting one per key."""
    keys = [key for (key,) in buckets.select("bucket").collect()]
    bitmap = [0] * (1 << (len(keys) // 2).bit_length())
    for key in keys:
        bitmap[(key >> 6) % len(bitmap)] |= 1 << (key & 63)
    return [bits - (bits >> 63 << 64) for bits in bitmap]


def _build_candidate_buckets(
    docs: DataFrame, n_lines: int, min_similarity: float
) -> DataFrame:
    """Materialise ``bucket, node`` rows such that any two similar lines share a bucket.

    Signatures are wide, so they are joined in batches of at most about ``n_lines`` members.
    """
    with workspace(docs.sparkSession) as persist:
        frequent, rare, signatures = _split_buckets_by_frequency(
            docs, n_lines, min_similarity
        )
        n_members = F.count("*").over(Window.partitionBy("least", "greatest"))
        rare = materialize(
            rare.withColumn("n_members", n_members).where(F.col("n_members") > 1)
        )
        is_large = F.col("n_members") > _MAX_SCREENED_ROWS
        large_buckets = frequent.union(rare.where(is_large).select(frequent.columns))
        small_buckets = rare.where(~is_large)
        members = small_buckets.select(
            F.xxhash64("least", "greatest").alias("bucket"), "node"
        )
        candidate_dfs = [large_buckets.withColumnRenamed("least", "bucket")]
        n_batches = math.ceil(members.count() / max(n_lines, 1))
        for batch_id in range(n_batches):
            batch = members.where(F.pmod("bucket", F.lit(n_batches)) == batch_id)
            candidate_dfs.append(
                materialize(
                    _filter_members_by_signature(
                        batch.join(signatures, "node"), min_similarity
                    )
                )
            )
        return persist(reduce(DataFrame.unionByName, candidate_dfs).distinct())


def _split_buckets_by_frequency(
    docs: DataFrame, n_lines: int, min_similarity: float
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return frequent buckets (``least, node``), the rest (``least, greatest, node``) and signatures.

    To avoid skew, the most frequent buckets are never shuffled into a single task. A frequent
    bucket with only a few lines left after pruning is returned with the rest.
    """
    spark, words = docs.sparkSession, F.col("words")
    n_sampled = min(max(n_lines * _SAMPLE_SHARE, _MIN_SAMPLE_LINES), _MAX_SAMPLE_LINES)
    n_batches = min(n_lines // _LINES_PER_SLICE + 1, _MAX_SLICES)
    build_keys = partial(_rarest_ngram_keys, words, spark=spark, n_spare=_SPARE_KEYS)

    def hash_words(lines: DataFrame) -> DataFrame:
        return lines.select("node", _word_hashes(F.col("line")).alias("words"))

    with workspace(spark) as persist, configured(spark, _SUBQUERY_TABLES):
        lines = _explode_lines_with_words(docs)
        sample_fraction = n_sampled / max(n_lines, n_sampled)
        sample = materialize(hash_words(lines.sample(fraction=sample_fraction, seed=0)))
        key_args = (min_similarity, _build_frequency_sketch(sample))
        key_args += (_build_bitmap(_frequent_buckets(sample, build_keys(*key_args))),)
        keys = build_keys(*key_args)
        frequent = F.broadcast(materialize(_frequent_buckets(sample, keys)))

        bit_positions = F.transform(words, _signature_bit).alias("marks")
        keyed_lines = hash_words(lines).select(
            "node", bit_positions, keys.alias("keys")
        )
        n_spare = F.size("keys") - _prefix_length(F.size("marks"), min_similarity)
        with configured(spark, _BIT_PACKING):
            keyed_lines = materialize(keyed_lines.withColumn("n_spare", n_spare))
        word_bits = keyed_lines.select(
            "node", F.size("marks").alias("n_words"), F.explode("marks").alias("word")
        )
        members = keyed_lines.select("node", F.explode("keys").alias("bucket"))
        shared = (
            members.join(frequent, "bucket")
            .groupBy("node", "fullness", "least")
            .count()
        )
        for batch_id in range(n_batches):
            batch = members.where(F.pmod("bucket", F.lit(n_batches)) == batch_id)
            merged = materialize(
                _merge_buckets(batch.join(frequent, "bucket", "left_anti"))
            )
            shared = shared.unionByName(merged, allowMissingColumns=True)
        pruned = persist(
            _prune_largest_buckets(shared, keyed_lines.select("node", "n_spare"))
        )

        frequent_members = pruned.where(F.col("greatest").isNull())
        bucket_sizes = frequent_members.groupBy("least").count()
        large_buckets = F.broadcast(
            persist(bucket_sizes.where(F.col("count") > _MAX_SCREENED_ROWS))
        )
        rare_members = pruned.where(F.col("greatest").isNotNull())
        return (
            frequent_members.join(large_buckets, "least", "left_semi").select(
                "least", "node"
            ),
            frequent_members.join(large_buckets, "least", "left_anti").unionByName(
                rare_members
            ),
            persist(_build_signatures(word_bits)),
        )


def _merge_buckets(members: DataFrame) -> DataFrame:
    """Re-key multi-member buckets by their minimum (``least``) and maximum (``greatest``) node ID.

    This preserves every candidate pair and merges the many buckets of one cluster or passage, while
    rarely merging unrelated ones. Each row represents ``count`` keys of a ``node`` whose buckets
    have the same quantised size (``fullness``).
    """
    bucket_window = Window.partitionBy("bucket")
    min_node = F.min("node").over(bucket_window)
    max_node = F.max("node").over(bucket_window)
    quantised_size = _quantise_bucket_size(F.count("*").over(bucket_window))
    rekeyed = members.select(
        "node", quantised_size, min_node.alias("least"), max_node.alias("greatest")
    )
    return (
        rekeyed.where(F.col("least") != F.col("greatest"))
        .groupBy(rekeyed.columns)
        .count()
    )


def _prune_largest_buckets(shared: DataFrame, spare_counts: DataFrame) -> DataFrame:
    """Drop each line's largest buckets, up to ``n_spare`` keys; return ``least, greatest, node``.

    Two similar lines share more keys than either may drop. All lines drop buckets in the same
    order, largest first, so both retain their last shared bucket. Buckets with a null ``greatest``
    were already frequent in the sample. Exact duplicates scale a line's ``count`` and its total
    ``n_spare`` by the same factor.
    """
    drop_order = (
        F.col("greatest").isNotNull(),
        F.desc("fullness"),
        "least",
        "greatest",
    )
    cumulative_keys = F.sum("count").over(
        Window.partitionBy("node").orderBy(*drop_order)
    )
    spare_totals = spare_counts.groupBy("node").agg(F.sum("n_spare").alias("n_spare"))
    ranked = shared.withColumn("n_spent", cumulative_keys).join(spare_totals, "node")
    retained = ranked.where(F.col("n_spent") > F.col("n_spare"))
    return retained.select("least", "greatest", "node").distinct()


def _filter_members_by_signature(
    members: DataFrame, min_similarity: float
) -> DataFrame:
    """Return ``bucket, node`` for members with a compatible signature elsewhere in their bucket.

    Each bucket is re-keyed by a hash of its remaining members, which deduplicates the many buckets
    shared by near duplicates.
    """
    pairs = _outline_pairs(members, min_similarity).where(
        _signatures_compatible("a", "b", min_similarity)
    )
    endpoints = pairs.select(
        "bucket", F.explode(F.array("a.node", "b.node")).alias("node")
    )
    bucket_nodes = endpoints.groupBy("bucket").agg(F.collect_set("node").alias("nodes"))
    rekeyed = bucket_nodes.select(
        F.xxhash64(F.sort_array("nodes")).alias("bucket"), "nodes"
    )
    return rekeyed.select("bucket", F.explode("nodes").alias("node")).distinct()


def _outline_pairs(members: DataFrame, min_similarity: float) -> DataFrame:
    """Generate enough ``a, b`` pairs to tell if each member is compatible with another in its bucket.

    Each signature is compared with the bucket's first, and with the others only if that fails.
    """
    signatures = F.sort_array(F.collect_list(F.struct("node", "n_words", *_WORD_BITS)))
    buckets = members.groupBy("bucket").agg(
        signatures[0].alias("first"),
        F.slice(signatures, 2, F.size(signatures)).alias("others"),
    )
    probes = buckets.withColumn("a", F.explode("others"))
    candidates = F.when(
        _signatures_compatible("a", "first", min_similarity), F.array("first")
    )
    pairs = probes.select(
        "bucket", "a", F.explode(candidates.otherwise(F.col("others"))).alias("b")
    )
    return pairs.where(F.col("a.node") != F.col("b.node"))


def _split_lines() -> Column:
    return F.split(document_text(), "\n")


def _explode_lines_with_words(docs: DataFrame) -> DataFrame:
    """Return each ``line`` containing a word, with its location (``place``) and hash (``node``)."""
    keyed_docs = docs.select(document_key().alias("key"), "text")
    lines = keyed_docs.select(
        "key", F.posexplode(_split_lines()).alias("line_no", "line")
    )
    return lines.where(F.col("line").rlike(_WORD)).select(
        F.struct("key", "line_no").alias("place"),
        F.xxhash64("line").alias("node"),
        "line",
    )


def _load_normalised_lines(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Read candidate lines from their documents; return each ``node`` and its encoded ``form``."""
    doc_line_numbers = lines.groupBy("first.key").agg(
        F.collect_list("first.line_no").alias("line_numbers")
    )
    candidates = docs.select(document_key().alias("key"), "text").join(
        doc_line_numbers, "key"
    )
    selected_lines = let(
        _split_lines(), lambda lines: F.transform("line_numbers", lambda n: lines[n])
    )
    candidates = candidates.select(F.explode(selected_lines).alias("line"))
    encoded_line = _encode_as_characters(normalise_line(F.col("line")))
    return candidates.select(
        F.xxhash64("line").alias("node"), encoded_line.alias("form")
    ).distinct()


def _encode_as_characters(words: Column) -> Column:
    """Hash each word to one of a million characters, as Spark's edit distance is character-based."""

    def to_code_point(word: Column) -> Column:
        return F.lpad(F.hex(F.shiftrightunsigned(F.hash(word), 12) + 0x10000), 8, "0")

    return F.decode(
        F.unhex(F.array_join(F.transform(words, to_code_point), "")), "UTF-32"
    )


def _explode_word_codes(forms: DataFrame) -> DataFrame:
    """Explode encoded lines into ``node, n_words, word`` rows, where ``word`` is a code point."""
    characters = F.explode(F.split("form", "")).alias("word")
    with_lengths = forms.withColumn("n_words", F.length("form"))
    return with_lengths.select("node", "n_words", characters).withColumn(
        "word", F.ascii("word")
    )


def _allowed_edits(n_words: Column, min_similarity: float) -> Column:
    return F.floor(n_words * (1 - min_similarity) + 1e-6)


def _bucket_by_rare_words(
    members: DataFrame, forms: DataFrame, min_similarity: float
) -> DataFrame:
    """Subdivide buckets by each member's rarest words, using one more than its allowed edits.

    Consider the rarest word that two matching lines share. Every rarer word in either line must be
    edited, and neither line can exceed its edit budget, so both are indexed under that word.
    A line can be in many buckets, so its words are ranked once across all input lines. Most
    sub-buckets hold a single component and are dropped before joining the other member columns.
    """
    member_forms = materialize(forms.join(members, "node", "left_semi"))
    shared_words = materialize(_rarest_shared_words(member_forms, min_similarity))
    # Merge buckets with the same largest component to index it only once, without losing any pair.
    merged = members.select(F.col("largest").alias("bucket"), "node", "part").distinct()
    word_index = lookup(merged, shared_words, "node", how="inner").withColumn(
        "word", F.explode("words")
    )
    word_index = word_index.withColumn("bucket", F.xxhash64("bucket", "word"))
    buckets = word_index.groupBy("bucket").agg(
        (F.min("part") != F.max("part")).alias("is_divided")
    )
    multi_component = materialize(buckets.where("is_divided").select("bucket"))
    candidates = lookup(
        word_index.select("bucket", "node"), multi_component, "bucket", how="left_semi"
    )
    node_attributes = members.drop("bucket").dropDuplicates(["node"])
    return lookup(candidates, node_attributes, "node", how="inner").select(
        members.columns
    )


def _rarest_shared_words(forms: DataFrame, min_similarity: float) -> DataFrame:
    """Take each ``node``'s rarest ``words`` and keep those that also occur in another line.

    There are only about a million word codes, so their counts are broadcast to avoid shuffling words.
    """
    with_budgets = forms.withColumn(
        "n_spare", _allowed_edits(F.length("form"), min_similarity)
    )
    characters = F.explode(F.array_distinct(F.split("form", ""))).alias("word")
    words = with_budgets.select("node", "n_spare", characters).withColumn(
        "word", F.ascii("word")
    )
    with_counts = words.join(F.broadcast(words.groupBy("word").count()), "word")
    ranks = F.sort_array(
        F.collect_list(F.shiftleft("count", _CODE_BITS) + F.col("word"))
    )
    rarest = F.slice(ranks, 1, F.col("n_spare").cast("int") + 1)
    shared_words = F.filter(rarest, lambda rank: F.shiftright(rank, _CODE_BITS) > 1)
    return with_counts.groupBy("node", "n_spare").agg(shared_words.alias("words"))


def _signature_bit(word: Column) -> Column:
    return word.bitwiseAND(64 * len(_WORD_BITS) - 1)


def _build_signatures(words: DataFrame) -> DataFrame:
    """Build each ``node``'s signature: ``n_words`` and a 256-bit word bitmap (:data:`_WORD_BITS`)."""
    position = _signature_bit(F.col("word")).cast("int")
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), position.bitwiseAND(63)
    )
    bitmap_columns = (
        F.bit_or(
            F.when(F.shiftright(position, 6) == index, bit_mask).otherwise(0)
        ).alias(name)
        for index, name in enumerate(_WORD_BITS)
    )
    return words.groupBy("node").agg(F.max("n_words").alias("n_words"), *bitmap_columns)


def _signatures_compatible(a: str, b: str, min_similarity: float) -> Column:
    """Check whether two signatures allow enough shared words to match, with no false negatives."""
    n_a = F.col(f"{a}.n_words")
    n_b = F.col(f"{b}.n_words")
    min_overlap = F.greatest(n_a, n_b) - _allowed_edits(
        F.greatest(n_a, n_b), min_similarity
    )

    def count_missing_bits(side: str, other_side: str) -> Column:
        return sum(
            F.bit_count(
                F.col(f"{side}.{bits}").bitwiseAND(
                    F.bitwise_not(f"{other_side}.{bits}")
                )
            )
            for bits in _WORD_BITS
        )

    return (n_a - count_missing_bits(a, b) >= min_overlap) & (
        n_b - count_missing_bits(b, a) >= min_overlap
    )


def _filter_pairs_by_signature(
    pairs: DataFrame, signatures: DataFrame, min_similarity: float
) -> DataFrame:
    """Drop pairs with incompatible signatures to avoid shuffling their full lines."""
    candidates = pairs
    for side in "ab":
        side_signatures = signatures.select(
            F.col("node").alias(side), F.struct("*").alias(f"outline_{side}")
        )
        candidates = lookup(candidates, side_signatures, side, how="inner")
    candidates = candidates.where(
        _signatures_compatible("outline_a", "outline_b", min_similarity)
    )
    return candidates.select(pairs.columns)


def _similar(pairs: DataFrame, forms: DataFrame, min_similarity: float) -> DataFrame:
    for side in "ab":
        pairs = lookup(pairs, forms.toDF(side, f"form_{side}"), side, how="inner")
    left, right = F.col("form_a"), F.col("form_b")
    max_edits = _allowed_edits(
        F.greatest(F.length(left), F.length(right)), min_similarity
    )

    def is_within_distance(n_edits: Column) -> Column:
        return F.call_function("levenshtein", left, right, n_edits.cast("int")) >= 0

    # Try a low threshold first: cost grows with it, and most long near duplicates need few edits.
    return pairs.where(
        is_within_distance(F.least(max_edits, F.lit(_FEW_EDITS)))
        | is_within_distance(max_edits)
    )


def _find_duplicate_lines(
    occurrences: DataFrame, lines: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Return the ``line_numbers`` to remove per document ``key``: all but each cluster's first."""
    repeated = lines.join(clusters, "node", "left")
    repeated = repeated.where(F.col("root").isNotNull() | (F.col("n_places") > 1))
    repeated = materialize(
        repeated.select("node", "first", F.nvl("root", "node").alias("root"))
    )
    first_occurrences = repeated.groupBy("root").agg(F.min("first").alias("kept"))
    canonical = lookup(repeated, first_occurrences, "root", how="inner").select(
        "node", "kept"
    )
    duplicates = lookup(occurrences, canonical, "node", how="inner").where(
        F.col("place") != F.col("kept")
    )
    return duplicates.groupBy("place.key").agg(
        F.collect_set("place.line_no").alias("line_numbers")
    )


def _remove_lines(line_numbers: Column) -> dict[str, Column]:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(index_range(F.size(lines)), line_numbers)
        return F.array_join(F.transform(remaining_indices, lambda n: lines[n]), "\n")

    return {
        "text": F.when(line_numbers.isNull(), F.col("text")).otherwise(
            let(_split_lines(), join_remaining_lines)
        ),
        "n_lines": F.when(document_text() == "", 0)
        .otherwise(F.size(_split_lines()))
        .cast("long"),
        "n_lines_removed": F.zeroifnull(F.array_size(line_numbers)).cast("long"),
    }
