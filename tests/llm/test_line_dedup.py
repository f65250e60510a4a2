import random
import re

import pytest
from pyspark.sql import functions as F

from tests.builders import make_df
from tests.compare import LARGE_SCALE_CONF
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    documents,
    apply_random_edits,
    brute_force_components,
    doc_sort_key,
    sort_rows,
    random_words,
    collect_results,
)
from trafficsift.llm import line_dedup, linking
from trafficsift.llm.line_dedup import dedup_lines, ngram_blocking_keys
from trafficsift.session import configured


def form(line):
    return re.findall(r"\w+", line.lower())


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        diagonal, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            diagonal, row[j] = row[j], min(
                row[j] + 1, row[j - 1] + 1, diagonal + (x != y)
            )
    return row[-1]


def apply_to_lines(spark, column_fn, lines):
    lines_df = make_df(spark, [(line,) for line in lines], "line string")
    return dict(lines_df.select("line", column_fn(F.col("line"))).collect())


@pytest.mark.parametrize("max_outsiders", [0, linking.MAX_OUTSIDERS])
def test_dedup_lines_matches_brute_force(spark, monkeypatch, max_outsiders):
    monkeypatch.setattr(linking, "MAX_OUTSIDERS", max_outsiders)
    rng = random.Random(3)
    pool = [random_words(rng, rng.choice([1, 5, 10, 14, 30])) for _ in range(25)]
    for _ in range(120):
        pool.append(apply_random_edits(rng, rng.choice(pool), rng.randint(1, 3)))
    pool += [rng.sample(words, len(words)) for words in pool[:10]]
    pool = [" ".join(words) for words in pool]
    pool += [f" {line.upper()}!\r" for line in pool[:20]] + ["", "---"] * 5
    docs = [(i, "\n".join(rng.choices(pool, k=6))) for i in range(60)] + EDGE_CASE_DOCS

    first_positions = {}
    for doc_id, text in sorted(docs, key=lambda doc: doc_sort_key(doc[0])):
        for line_no, line in enumerate((text or "").split("\n")):
            first_positions.setdefault(line, (doc_sort_key(doc_id), line_no))

    def is_similar(a, b):
        max_length = max(len(form(a)), len(form(b)))
        return 5 * edit_distance(form(a), form(b)) <= max_length

    groups = brute_force_components(filter(form, first_positions), is_similar)
    canonical_positions = {
        line: min(map(first_positions.get, group)) for line, group in groups.items()
    }

    def build_expected_row(doc_id, text):
        lines = text.split("\n") if text else []
        retained_lines = [
            x
            for n, x in enumerate(lines)
            if not form(x) or canonical_positions[x] == (doc_sort_key(doc_id), n)
        ]
        return (
            doc_id,
            text and "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        )

    with configured(spark, LARGE_SCALE_CONF):
        result = dedup_lines(documents(spark, docs))
        result = collect_results(result, "doc_id", "text", "n_lines", "n_lines_removed")
    assert result == sort_rows(build_expected_row(*doc) for doc in docs)


def test_removes_near_duplicates_and_keeps_other_lines(spark):
    notice = (
        "Subscribe to our weekly newsletter for updates about gardening and cooking"
    )
    long_line = " ".join(random_words(random.Random(1), 40_000))
    reversed_notice = " ".join(reversed(notice.split()))
    docs = [
        (
            1,
            f"{notice}\n\n{long_line}\nCopyright 2023 Example Publishing House, all rights reserved",
        ),
        (
            2,
            f"Own words\n{notice.replace('weekly', 'weakly')}\n\n{reversed_notice}\nOWN words.",
        ),
        (
            3,
            f"{long_line} more\ncopyright 2024 Example Publishing House. All rights reserved.",
        ),
    ]
    result = collect_results(dedup_lines(documents(spark, docs)), "doc_id", "text")
    assert result == [docs[0], (2, f"Own words\n\n{reversed_notice}"), (3, "")]


def test_dissimilar_templated_lines_avoid_all_pairs_comparison(spark, monkeypatch):
    def make_log_line(*codes):
        return "request served from cache by node " + " ".join(
            f"{code:03x}" for code in codes
        )

    # The codes yield too few unique n-grams, so all lines share a blocking key from the template.
    dissimilar_lines = [make_log_line(*range(4 * i, 4 * i + 4)) for i in range(1000)]
    replaced = make_log_line(4001, 4002, 6, 7)
    longer = make_log_line(8, 9, 4003, 10, 11, 4004)
    shorter = make_log_line(12, 15)
    reordered = make_log_line(19, 18, 17, 16)
    docs = list(enumerate([*dissimilar_lines, reordered, replaced, longer, shorter]))
    comparison_counts = []
    original_similar = line_dedup._similar

    def spy_similar(pairs_df, *args):
        comparison_counts.append(pairs_df.count())
        return original_similar(pairs_df, *args)

    monkeypatch.setattr(line_dedup, "_similar", spy_similar)
    result = collect_results(dedup_lines(documents(spark, docs)), "doc_id", "text")
    assert result == sort_rows((i, text if i <= 1000 else "") for i, text in docs)
    n_first_pivot_pairs, n_second_pivot_pairs, n_remaining_pairs = comparison_counts
    assert (
        max(n_first_pivot_pairs, n_second_pivot_pairs) < len(docs)
        and n_remaining_pairs < 10
    )


def test_replacing_one_word_preserves_a_blocking_key(spark):
    rng = random.Random(5)
    lines = [random_words(rng, 20) for _ in range(300)]
    pairs = [
        (" ".join(words), " ".join([*words[1:], "replacement"])) for words in lines
    ]
    keys = apply_to_lines(
        spark,
        lambda x: ngram_blocking_keys(x, 0.8),
        [line for pair in pairs for line in pair],
    )
    assert all({*keys[a]} & {*keys[b]} for a, b in pairs)
    unrelated_keys = [key for line, _ in pairs for key in keys[line]]
    assert len(set(unrelated_keys)) == len(unrelated_keys)


def test_removes_lines_only_within_edit_distance_threshold(spark):
    rng = random.Random(7)
    docs, expected = [], []
    for n_words in range(10, 200, 5):
        words = random_words(rng, n_words)
        at_limit = [f"near{n}" if n % 5 == 2 else word for n, word in enumerate(words)]
        over_limit = [
            f"far{n}" if n % 5 == 2 or n == 0 else word for n, word in enumerate(words)
        ]
        docs.append((n_words, "\n".join(map(" ".join, [words, at_limit, over_limit]))))
        expected.append((n_words, "\n".join(map(" ".join, [words, over_limit]))))
    assert collect_results(
        dedup_lines(documents(spark, docs)), "doc_id", "text"
    ) == sort_rows(expected)


@pytest.mark.parametrize("percent", [0, 30, 50, 60, 67, 75, 80, 90, 100])
def test_similar_lines_share_blocking_key_at_any_threshold(spark, percent):
    rng = random.Random(percent)
    pairs = []
    for _ in range(1500):
        words = rng.choices(
            random_words(rng, rng.choice([2, 50])), k=rng.randint(1, 25)
        )
        edited = list(words)
        for _ in range(
            rng.randint(0, 1 + len(words) * (100 - percent) // max(percent, 50))
        ):
            edited.insert(rng.randint(0, len(edited)), "new")
        edited = apply_random_edits(
            rng, edited, rng.randint(0, len(words) * (100 - percent) // 100)
        )
        if 100 * edit_distance(words, edited) <= (100 - percent) * max(
            len(words), len(edited)
        ):
            pairs.append((" ".join(words), " ".join(edited).upper()))
    frequency_levels = bytes(rng.choices(range(43), k=64))
    lines = [line for pair in pairs for line in pair]
    keys = apply_to_lines(
        spark,
        lambda line: ngram_blocking_keys(line, percent / 100, frequency_levels),
        lines,
    )
    assert len(pairs) > 300 and all({*keys[a]} & {*keys[b]} for a, b in pairs)


def test_deduplicates_short_lines_differing_by_one_edit(spark):
    rng = random.Random(11)
    pairs = []
    for n_words in range(5, 11):
        for n_letters in (3, 6):
            for pos in range(n_words):
                for replacement in ([], ["changed"]):
                    words = [
                        f"{rng.getrandbits(12):0{n_letters}x}" for _ in range(n_words)
                    ]
                    edited = [*words[:pos], *replacement, *words[pos + 1 :]]
                    pairs.append(rng.sample([" ".join(words), " ".join(edited)], 2))
    result = dedup_lines(documents(spark, enumerate(map("\n".join, pairs))))
    assert collect_results(result, "doc_id", "text") == sort_rows(
        enumerate(first for first, _ in pairs)
    )


def candidate_buckets(spark, lines):
    """Return the sorted lines in each candidate bucket that remains to be compared."""
    line_by_node = {
        node: line for line, node in apply_to_lines(spark, F.xxhash64, lines).items()
    }
    members_df = line_dedup._build_candidate_buckets(
        documents(spark, enumerate(lines)), len(lines), 0.8
    )
    buckets = members_df.groupBy("bucket").agg(F.collect_list("node")).collect()
    return sorted(sorted(map(line_by_node.get, nodes)) for _, nodes in buckets)


def test_boilerplate_phrase_does_not_make_long_lines_candidates(spark):
    # Every non-boilerplate word is more frequent than the words in the phrase.
    rng = random.Random(13)
    words = [f"own{n}" for n in range(80)]
    phrase = " ".join(f"stock{n}" for n in range(8))
    lines = [" ".join([*rng.choices(words, k=200), phrase]) for _ in range(40)]
    assert max(map(len, candidate_buckets(spark, lines)), default=0) < 10


def test_cluster_in_many_oversized_buckets_is_subdivided_once(spark):
    normalized_lines = make_df(
        spark, [(1, "abcde"), (2, "abcde"), (3, "abcde")], "node long, form string"
    )
    members = [
        (bucket, node, max(node, 2), 2) for bucket in range(30) for node in (1, 2, 3)
    ]
    members = make_df(spark, members, "bucket long, node long, part long, largest long")
    assert (
        line_dedup._bucket_by_rare_words(members, normalized_lines, 0.8).count()
        == 3 * 2
    )


def test_slices_keep_one_bucket_per_near_duplicate_pair_and_prune_shared_passages(
    spark, monkeypatch
):
    monkeypatch.setattr(line_dedup, "_LINES_PER_SLICE", 25)
    monkeypatch.setattr(line_dedup, "_MAX_FREQUENT_BUCKETS", 0)
    rng = random.Random(17)
    originals = [[f"w{rng.getrandbits(40)}" for _ in range(40)] for _ in range(15)]

    def edit_words(words, positions):
        return " ".join(
            f"{word}x" if n in positions else word for n, word in enumerate(words)
        )

    similar_pairs = [
        sorted([edit_words(words, ()), edit_words(words, range(2, 40, 5))])
        for words in originals
    ]
    dissimilar_lines = [edit_words(words, range(20)) for words in originals]
    lines = [*(line for pair in similar_pairs for line in pair), *dissimilar_lines]
    assert candidate_buckets(spark, lines) == sorted(similar_pairs)

    monkeypatch.setattr(line_dedup, "_MAX_SCREENED_ROWS", 1)
    unfiltered_buckets = candidate_buckets(spark, lines)
    assert all(
        any({*pair} <= {*bucket} for bucket in unfiltered_buckets)
        for pair in similar_pairs
    )


def make_near_duplicate_lines(n_lines):
    rng = random.Random(19)
    words = [f"w{rng.getrandbits(40)}" for _ in range(100)]
    return [
        " ".join([*words[: n % 100], f"own{n}", *words[n % 100 + 1 :]])
        for n in range(n_lines)
    ]


@pytest.mark.parametrize("max_frequent", [0, line_dedup._MAX_FREQUENT_BUCKETS])
def test_large_cluster_produces_few_candidate_rows_per_line(
    spark, monkeypatch, max_frequent
):
    monkeypatch.setattr(line_dedup, "_MAX_FREQUENT_BUCKETS", max_frequent)
    lines = make_near_duplicate_lines(2500)
    buckets = candidate_buckets(spark, lines)
    assert sorted(lines) in buckets
    assert sum(map(len, buckets)) < 8 * len(lines)


def make_lines_sharing_passage(word_prefix, n_lines):
    """Build dissimilar lines that share half of their words."""
    shared_passage = " ".join(f"{word_prefix}{n}" for n in range(30))
    return [
        shared_passage + "".join(f" {word_prefix}{i}_{n}" for n in range(30))
        for i in range(n_lines)
    ]


def test_signature_filter_avoids_all_pairs_for_clusters_and_shared_passages(
    spark, monkeypatch
):
    # Simulate a large corpus, where sampling misses groups of this size.
    monkeypatch.setattr(line_dedup, "_MAX_FREQUENT_BUCKETS", 0)
    near_duplicates = make_near_duplicate_lines(40)
    dissimilar_lines = make_lines_sharing_passage("passage", 400)
    docs = list(
        enumerate(
            [*dissimilar_lines, *near_duplicates, f"{dissimilar_lines[7]} and more"]
        )
    )
    row_counts = []
    original_outline_pairs = line_dedup._outline_pairs

    def spy_outline_pairs(members_df, *args):
        pairs_df = original_outline_pairs(members_df, *args)
        row_counts.append((pairs_df.count(), members_df.count()))
        return pairs_df

    monkeypatch.setattr(line_dedup, "_outline_pairs", spy_outline_pairs)
    result = collect_results(dedup_lines(documents(spark, docs)), "doc_id", "text")
    assert result == sort_rows(
        (i, text if i <= len(dissimilar_lines) else "") for i, text in docs
    )
    assert row_counts and all(n_pairs <= n_members for n_pairs, n_members in row_counts)


def test_near_duplicates_remain_candidates_when_bucket_pivot_is_dissimilar(spark):
    rows = [
        (0, node, 10, 1023 << shift, 0, 0, 0)
        for node, shift in enumerate([0, 10, 20, 10])
    ]
    signature_schema = ", ".join(f"{name} long" for name in line_dedup._WORD_BITS)
    members_df = make_df(
        spark, rows, f"bucket long, node long, n_words int, {signature_schema}"
    )
    assert sorted(
        row.node
        for row in line_dedup._filter_members_by_signature(members_df, 0.8).collect()
    ) == [1, 3]


@pytest.fixture
def stored_plans(monkeypatch):
    """Capture the physical plan of each DataFrame that ``line_dedup`` materializes."""
    plans = []
    original_materialize = line_dedup.materialize

    def spy_materialize(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_materialize(df)

    monkeypatch.setattr(line_dedup, "materialize", spy_materialize)
    return plans


def test_word_statistics_are_not_inlined_in_query_plans(spark, stored_plans):
    lines = make_near_duplicate_lines(2)
    assert candidate_buckets(spark, lines) == [sorted(lines)]
    assert max(map(len, stored_plans)) < line_dedup._WORD_SLOTS


def test_rare_words_are_ranked_without_sorting_all_words(spark, stored_plans):
    normalized_lines = [(1, "abcdx"), (2, "abcdxx"), (3, "abcyz"), (4, "abcvw")]
    members = [(0, node, node, 4) for node, _ in normalized_lines]
    normalized_lines = make_df(spark, normalized_lines, "node long, form string")
    members = make_df(spark, members, "bucket long, node long, part long, largest long")
    with configured(spark, LARGE_SCALE_CONF):
        sub_buckets = line_dedup._bucket_by_rare_words(
            members, normalized_lines, 0.8
        ).groupBy("bucket")
        buckets = sub_buckets.agg(F.sort_array(F.collect_list("node"))).collect()
    assert [nodes for _, nodes in buckets] == [[1, 2], [1, 2]]
    word_level_plans = [plan for plan in stored_plans if "split(form" in plan]
    assert word_level_plans and not any(
        re.search("Window|SortMergeJoin", plan) for plan in word_level_plans
    )


def test_duplicate_lines_produce_one_signature(spark):
    line = " ".join(f"word{n}" for n in range(50))
    [hashes] = apply_to_lines(spark, line_dedup._word_hashes, [line]).values()
    *_, signatures_df = line_dedup._split_buckets_by_frequency(
        documents(spark, enumerate([line] * 3)), 3, 0.8
    )
    [signature] = signatures_df.collect()
    bitmask = sum(
        signature[name] % 2**64 << 64 * n
        for n, name in enumerate(line_dedup._WORD_BITS)
    )
    assert (signature.n_words, bitmask) == (
        50,
        sum({1 << word_hash % 256 for word_hash in hashes}),
    )


@pytest.mark.parametrize("n_copies", [1, 3])
def test_boilerplate_missed_by_sampling_does_not_create_candidates(
    spark, monkeypatch, n_copies
):
    monkeypatch.setattr(line_dedup, "_MAX_FREQUENT_BUCKETS", 0)
    monkeypatch.setattr(line_dedup, "_LINES_PER_SLICE", 250)
    # Every non-boilerplate word is more frequent than the words in the phrase.
    rng = random.Random(23)
    words = [f"own{n}" for n in range(150)]
    phrase = " ".join(f"stock{n}" for n in range(6))
    lines = [" ".join([*rng.choices(words, k=400), phrase]) for _ in range(100)]
    assert max(map(len, candidate_buckets(spark, lines * n_copies)), default=0) < 10


@pytest.mark.parametrize("max_frequent", [0, 20, line_dedup._MAX_FREQUENT_BUCKETS])
def test_pairs_sharing_only_frequent_buckets_remain_candidates(
    spark, monkeypatch, max_frequent
):
    monkeypatch.setattr(line_dedup, "_MAX_FREQUENT_BUCKETS", max_frequent)
    monkeypatch.setattr(line_dedup, "_LINES_PER_SLICE", 500)
    rng, pairs = random.Random(29), []
    for i in range(400):
        # The edits change every n-gram unique to a line, so a pair shares only common n-grams.
        n_edits, passage_id = rng.randint(1, 8), rng.randrange(4)
        words = [
            f"common{passage_id}_{n}" for n in range(5 * n_edits + rng.randrange(5))
        ]
        edit_positions = rng.sample(range(1, len(words), 3), n_edits)
        line = [
            f"own{i}_{n}" if n in edit_positions else word
            for n, word in enumerate(words)
        ]
        replacement = rng.choice(["", f"other{i}"])
        edited = [
            replacement if n in edit_positions else word for n, word in enumerate(words)
        ]
        pairs.append({" ".join(line), " ".join(edited)})
    buckets = candidate_buckets(
        spark, [line for pair in pairs for line in sorted(pair)]
    )
    assert all(any(pair.issubset(bucket) for bucket in buckets) for pair in pairs)
