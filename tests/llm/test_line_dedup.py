import cProfile
import gc
import random
from collections import Counter
from itertools import combinations, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    documents,
    apply_random_edits,
    make_false_positive_lines,
    reference_components,
    words,
)
from tests.support.compare import values
from tests.support.disk import measure_peak_disk_usage
from tillbook.llm import line_buckets, line_dedup, simhash, similar_lines
from tillbook.llm.edit_distance import are_similar, are_within_distance
from tillbook.llm.line_dedup import duplicate_lines, remove_duplicate_lines
from tillbook.llm.tasks import map_batches


def reference_edit_distance(first: str, second: str) -> int:
    row = list(range(len(second) + 1))
    for i, char_a in enumerate(first, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(second):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def filter_similar_pairs(
    lines: list[str], pairs: list[tuple[int, int]]
) -> list[tuple[int, int]]:
    return list(
        compress(pairs, are_similar([(lines[a], lines[b]) for a, b in pairs], 80))
    )


@settings(max_examples=500, deadline=None, database=None)
@given(st.text("ab é", max_size=30), st.text("ab é", max_size=30), st.integers(0, 100))
def test_edit_similarity_is_exact(first, second, percent):
    distance = reference_edit_distance(first, second)
    assert list(
        are_within_distance([(first, second)] * 2, [distance, distance - 1])
    ) == [True, False]
    scaled_limit = (100 - percent) * max(len(first), len(second))
    assert are_similar([(first, second)], percent)[0] == (
        100 * distance <= scaled_limit
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.text(st.sampled_from(" \t\n\0.İß\u00a0") | st.characters(codec="utf-8"))
    )
)
def test_normalize_lines_matches_per_word_reference(lines):
    chars = pc.utf8_lower(pa.array(list("".join(lines)), pa.string()))
    is_word_char = pc.match_substring_regex(chars, r"[\pL\pM\pN]")
    allowed_chars = set(
        chars.filter(pc.or_(pc.utf8_is_alnum(chars), is_word_char)).to_pylist()
    )
    lines = pa.array(lines, pa.string())
    tokenized = pc.utf8_split_whitespace(pc.utf8_lower(lines)).to_pylist()
    cleaned = (
        ["".join(c for c in word if c in allowed_chars) for word in line]
        for line in tokenized
    )
    expected = [" ".join(filter(None, line)) for line in cleaned]
    assert simhash.normalize_lines(lines).to_pylist() == expected


def test_very_long_lines_are_verified_in_reasonable_time():
    rng = random.Random(19)
    line = words(rng, 100_000)
    shifted = apply_random_edits(
        rng, line[:5000] + words(rng, 300) + line[5000:-200], 500
    )
    assert are_similar([(" ".join(line), " ".join(shifted))], 95)
    assert not are_similar(
        [(" ".join(line), " ".join(rng.sample(line, len(line))))], 80
    )


def test_batched_verification_finds_optimal_alignments():
    rng, pairs = random.Random(20), []
    for _ in range(60):
        line = words(rng, rng.randint(10, 50))
        edited = apply_random_edits(
            rng, line[rng.randint(0, 9) :] + words(rng, rng.randint(0, 9)), 3
        )
        pairs.append((" ".join(line), " ".join(edited)))
    distances = [reference_edit_distance(*pair) for pair in pairs]
    limits = distances + [distance - 1 for distance in distances]
    assert list(are_within_distance(pairs * 2, limits)) == [True] * 60 + [False] * 60


@pytest.mark.parametrize(
    "alphabet", ["ab", "abc é\0", "aš\u6161\u6100 ", "a\U00010061😀"]
)
def test_large_batch_verification_is_exact(alphabet):
    rng, pairs = random.Random(38), []
    for length in (1, 5, 30, 63, 64, 65, 127, 128, 129, 200, 400, 700):
        for n_edits in (0, 1, length // 6, length):
            chars = rng.choices(alphabet, k=length)
            line = "".join(chars)
            for pos in rng.choices(range(length + 1), k=n_edits):
                chars[pos : pos + rng.randint(0, 2)] = rng.choices(
                    alphabet, k=rng.randint(0, 2)
                )
            pairs.append((line, "".join(chars)))
        pairs += [
            (line, line[length // 4 :] + line[: length // 5]),
            (line[length // 3 :], line),
        ]
    distances = np.array([reference_edit_distance(*pair) for pair in pairs])
    margins = np.repeat([0, -1, 9, -9] * 60, len(pairs))
    is_within = are_within_distance(
        pairs * 240, (np.tile(distances, 240) + margins).tolist()
    )
    assert (is_within == (margins >= 0)).all()


def test_large_batch_makes_few_python_calls_per_pair():
    rng = random.Random(39)
    lines = [words(rng, 50) for _ in range(2000)]
    pairs = [
        (" ".join(line), " ".join(apply_random_edits(rng, line, 13))) for line in lines
    ]
    with cProfile.Profile() as profile:
        is_similar = are_similar(pairs, 80)
    assert 0 < is_similar.sum() < len(pairs)
    assert sum(entry.callcount for entry in profile.getstats()) < 10 * len(pairs)


def test_large_batch_of_long_lines_makes_few_python_calls_per_pair():
    rng = random.Random(40)
    lines = [words(rng, 220) for _ in range(1000)]
    pairs = [
        (" ".join(line), " ".join(apply_random_edits(rng, line, 62))) for line in lines
    ]
    with cProfile.Profile() as profile:
        is_similar = are_similar(pairs, 80)
    assert list(is_similar[:40]) == [are_similar([pair], 80)[0] for pair in pairs[:40]]
    assert 0 < is_similar[:40].sum() < 40
    assert sum(entry.callcount for entry in profile.getstats()) < 30 * len(pairs)


def test_large_batch_verification_is_exact_with_large_alphabet():
    rng = random.Random(41)
    alphabet = [chr(0x4E00 + offset) for offset in range(512)]
    pairs = [("".join(alphabet[:256]), "".join(alphabet[256:]))]
    for length in (3, 64, 130, 200):
        line = rng.choices(alphabet, k=length)
        edited = [rng.choice(alphabet) if rng.random() < 0.2 else char for char in line]
        pairs.append(("".join(line), "".join(edited[1:])))
    distances = np.array([reference_edit_distance(*pair) for pair in pairs])
    margins = np.repeat([0, -1] * 100, len(pairs))
    is_within = are_within_distance(
        pairs * 200, (np.tile(distances, 200) + margins).tolist()
    )
    assert (is_within == (margins == 0)).all()


def test_lines_colliding_in_many_blocks_are_screened_in_one_bucket(spark):
    rng = random.Random(42)
    lines = [" ".join(words(rng, 200)) for _ in range(30)]
    normalized = pa.array(
        [*(f"{line} more" for line in lines[:20]), *lines, *lines[15:25]]
    )
    signatures = line_buckets.compute_signatures(normalized, 32)
    signatures_df = spark.createDataFrame(
        pa.table(list(signatures), ["node", "length", "fingerprint"])
    )
    config = line_buckets.SearchConfig(80, 32, bucket_limit=512, tables=3, room=12_000)
    candidates_df = line_buckets.find_bucket_collisions(signatures_df, config)
    result_df = candidates_df.selectExpr(
        "node", "array_size(buckets) as buckets", "repeats"
    )
    expected = zip(
        signatures[0].tolist(), [1] * 40 + [None] * 5, [False] * 35 + [True] * 10
    )
    assert set(values(result_df)) == set(expected)


def test_cluster_frequent_in_one_batch_links_to_members_in_other_batches(
    spark, monkeypatch
):
    monkeypatch.setattr(similar_lines, "_ENTRIES_PER_TABLE", 10)
    line = " ".join(words(random.Random(43), 60))
    texts = [
        "\n".join(f"{line} {number}" for number in range(50)),
        f"{line} x",
        f"{line} y",
    ]
    result_df = duplicate_lines(documents(spark, texts).repartitionByRange(3, "doc_id"))
    assert (
        set(values(result_df, "kept_id", "kept_line_no")) == {(0, 0)}
        and result_df.count() == 51
    )


def test_saturated_prefilter_and_invalid_utf8_do_not_affect_groups(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_SIEVE_WORDS", 1)
    line = " ".join(words(random.Random(44), 30)).encode()
    # Synthetic texts with deliberately invalid UTF-8.
    texts = [
        b"\xe2\x82\nMe\xffnu\n" + line + b"\xc3",
        b"menu\n\xed\xa0\x80\n\xa9" + line + b" x",
    ]
    docs = documents(spark, ["", ""], raw=texts).selectExpr(
        "doc_id", "string(raw) as text"
    )
    assert values(duplicate_lines(docs)) == [(1, 0, 0, 1), (1, 2, 0, 2)]


def test_map_batches_coalesces_small_batches_and_freezes_gc(spark):
    def emit_batch_stats(batch):
        yield [len(batch)], [gc.get_freeze_count()]

    df = spark.range(0, 50_000, 1, 1)
    stats = values(
        map_batches(
            df, emit_batch_stats, "rows bigint, spared bigint", gather_bytes=200_000
        )
    )
    assert [n_rows for n_rows, _ in stats] == [20_000, 30_000]
    assert all(n_frozen > 10_000 for _, n_frozen in stats)


def test_links_long_lines_with_evenly_spread_edits(spark):
    line = " ".join(words(random.Random(26), 6000))[:36_000].strip()
    # Deliberately replace every twentieth character.
    edited = "".join("x" if pos % 20 == 7 else char for pos, char in enumerate(line))
    assert are_similar([(line, edited)], 94) and not are_similar([(line, edited)], 96)
    assert values(duplicate_lines(documents(spark, [line, edited]))) == [(1, 0, 0, 0)]


def test_fingerprints_share_a_block_after_one_edit_and_separate_unrelated_lines():
    rng = random.Random(9)
    lines = [words(rng, 40) for _ in range(500)]
    lines += [apply_random_edits(rng, line, 1) for line in lines]
    fingerprints = simhash.compute_fingerprints(pa.array(map(" ".join, lines)), 32)
    assert (fingerprints[:500] == fingerprints[500:]).any(axis=1).all()
    assert (
        simhash.hamming_distances(fingerprints[:499], fingerprints[1:500]).min()
        > 0.4 * 32 * simhash.BLOCK_BITS
    )
    unbatched = simhash.compute_fingerprints(pa.array([" ".join(lines[777])]), 32)
    assert (unbatched == fingerprints[777]).all()


def test_recall_on_sample_data(spark, sample_data):
    """Ground truth is all similar line pairs with at least a third of their letters in shared words."""
    table = pq.read_table(sample_data / "sf0.01" / "documents.parquet")
    lines = simhash.normalize_lines(
        pc.split_pattern(table["text"].combine_chunks(), "\n").flatten()
    )
    lines = sorted(set(lines.to_pylist()) - {""}, key=lambda line: (len(line), line))
    inverted_index, pairs = {}, []
    for line_id, line in enumerate(lines):
        overlap = np.zeros(line_id)
        for word, count in Counter(line.split()).items():
            overlap[inverted_index.setdefault(word, [])] += count * len(word)
            inverted_index[word].append(line_id)
        candidates = np.flatnonzero(3 * overlap >= len(line.replace(" ", "")))
        pairs += [(line_id, candidate_id) for candidate_id in candidates]
    true_pairs = filter_similar_pairs(lines, pairs)

    kept_ids = dict(
        values(duplicate_lines(documents(spark, lines)), "doc_id", "kept_id")
    )
    hits = [kept_ids.get(a, a) == kept_ids.get(b, b) for a, b in true_pairs]
    assert len(hits) > 200 and np.mean(hits) >= 0.98


@pytest.mark.parametrize("bucket_limit", [2, 7, 2048])
def test_groups_match_brute_force(spark, as_on_a_cluster, bucket_limit):
    rng = random.Random(10)
    lines = [words(rng, rng.randint(3, 40)) for _ in range(120)] + [words(rng, 30)]
    lines += [apply_random_edits(rng, lines[-1], rng.randint(0, 2)) for _ in range(59)]
    lines += [apply_random_edits(rng, line, rng.randint(0, 3)) for line in lines[:100]]
    # Reordering the words gives the same fingerprint but fails edit distance verification.
    lines += [rng.sample(line, len(line)) for line in lines[:20]]
    lines = [" ".join(line) for line in rng.sample(lines, len(lines))]

    edges = filter_similar_pairs(lines, list(combinations(range(300), 2)))
    roots = enumerate(reference_components(300, edges))
    docs = documents(
        spark, ["\n".join(lines[start : start + 5]) for start in range(0, 300, 5)]
    )
    assert values(duplicate_lines(docs, bucket_limit=bucket_limit)) == [
        (*divmod(line_id, 5), *divmod(root, 5))
        for line_id, root in roots
        if line_id != root
    ]


def test_finds_similar_lines_of_any_length_when_many_words_differ(spark, monkeypatch):
    monkeypatch.setattr(similar_lines, "_ENTRIES_PER_TABLE", 20)
    # Synthetic lines, deliberately corrupted by replacing words or appending a letter to each word.
    rng = random.Random(12)
    lines = [words(rng, count) for count in (6, 12, 24, 48, 96, 300) for _ in range(10)]
    pairs = [
        (" ".join(line), " ".join(apply_random_edits(rng, line, len(line) // 6)))
        for line in lines
    ]
    long_words = ["".join(words(rng, 3)) for _ in range(8)]
    pairs += [(" ".join(long_words), " ".join(f"{word}s" for word in long_words))]
    pairs += [("größe", "grüße"), ("all rights", "alt righks")]
    pairs = list(compress(pairs, are_similar(pairs, 80)))
    assert len(pairs) > 55
    docs = documents(spark, ["\n".join(pair) for pair in pairs])
    assert values(duplicate_lines(docs)) == [
        (doc_id, 1, doc_id, 0) for doc_id in range(len(pairs))
    ]


@pytest.mark.parametrize("length", [5, 9, 14, 15, 30, 100, 1000])
def test_lines_with_typos_share_a_fingerprint_block(length):
    rng = random.Random(length)
    lines = ["".join(rng.choices("abcdefghijklmnop", k=length)) for _ in range(300)]
    # Deliberately replace one character in twenty, and at least one per line.
    typo_positions = [
        set(rng.sample(range(length), max(length // 20, 1))) for _ in lines
    ]
    for line, positions in zip(lines, typo_positions):
        lines.append(
            "".join("é" if pos in positions else char for pos, char in enumerate(line))
        )
    for n_blocks, min_recall in ((similar_lines.DEFAULT_BLOCKS, 0.95), (128, 1)):
        fingerprints = simhash.compute_fingerprints(pa.array(lines), n_blocks)
        assert (fingerprints[:300] == fingerprints[300:]).any(
            axis=1
        ).mean() >= min_recall


@pytest.mark.parametrize("bucket_limit", [3, 512])
def test_links_similar_lines_among_false_positives_with_same_template(
    spark, bucket_limit
):
    rng = random.Random(33)
    # The repeated letter adds very few distinct n-grams, so all lines share nearly all blocks.
    template = " ".join(words(rng, 60))
    fill_chars = "cdfghjqwxyz"
    lines = [
        f"{template} {letter * size}" for letter in fill_chars for size in (200, 201)
    ]
    result_df = duplicate_lines(documents(spark, lines), bucket_limit=bucket_limit)
    assert values(result_df, "doc_id", "kept_id") == [
        (n + 1, n) for n in range(0, len(lines), 2)
    ]


def test_disk_usage_is_bounded_by_text_size_despite_bucket_collisions(
    spark, monkeypatch
):
    monkeypatch.setattr(similar_lines, "_LEAST_ROOM", 1)
    lines = make_false_positive_lines(random.Random(34), 150)
    docs = documents(spark, [*lines, f"{lines[7]} more"])
    actual, peak_bytes = measure_peak_disk_usage(
        spark, lambda: values(duplicate_lines(docs))
    )
    assert actual == [(600, 0, 7, 0)]
    assert 0 < peak_bytes < 2 * sum(map(len, lines))


def test_multi_pass_sliced_search_finds_all_links_with_odd_block_count(
    spark, monkeypatch
):
    monkeypatch.setattr(similar_lines, "_LEAST_ROOM", 1 << 19)
    rng = random.Random(35)
    lines = [words(rng, 30) for _ in range(10)]
    lines = [
        " ".join(apply_random_edits(rng, line, rng.randint(0, 5))) for line in lines * 8
    ]
    roots = reference_components(
        80, filter_similar_pairs(lines, list(combinations(range(80), 2)))
    )
    result_df = duplicate_lines(documents(spark, lines), blocks=67, bucket_limit=4)
    expected = [
        (line_id, root) for line_id, root in enumerate(roots) if line_id != root
    ]
    assert values(result_df, "doc_id", "kept_id") == expected


def test_keeps_first_occurrence_unchanged(spark):
    long_line = " ".join(words(random.Random(11), 20_000))
    texts = [
        "Über uns!\n\n---\nOwn line\nüber  UNS",
        "\n---\n* Über, uns *\r\nlast\n",
        "own line",
        "own line",
        None,
        "",
        f"{long_line}\n{long_line} more",
        "own line",
    ]
    docs = documents(
        spark, texts, [1, 2, 3, 3, 4, 5, 6, None], id=[9] * 8, n_lines=texts
    )
    assert values(
        remove_duplicate_lines(docs), "doc_id", "text", "n_lines", "n_removed", "id"
    ) == [
        (None, "own line", 1, 0, 9),
        (1, "Über uns!\n\n---\nOwn line", 5, 1, 9),
        (2, "\n---\nlast\n", 5, 1, 9),
        (3, "", 1, 1, 9),
        (4, None, 0, 0, 9),
        (5, "", 1, 0, 9),
        (6, long_line, 2, 1, 9),
    ]


@pytest.mark.parametrize("texts", [[], ["", "?!"]])
def test_corpus_without_words_is_unchanged(spark, texts):
    assert values(remove_duplicate_lines(documents(spark, texts)), "text") == texts
