"""Tests for SimHash near-duplicate grouping, checked against brute-force pairwise comparison."""

import random
import re

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from quayside.llm import jobs, simhash
from quayside.llm.components import find_component_roots
from tests.llm.corpus import documents, prose, make_dirty_documents, words_of
from tests.support.plans import get_formatted_plan
from tests.support.tables import frame, count_row_tuples, values


def reference_fingerprint(text):
    words = words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(fingerprints, max_distance):
    components = {}
    for root in sorted(fingerprints):
        frontier = [] if root in components else [root]
        while frontier:
            components.update(dict.fromkeys(frontier, root))
            unvisited = fingerprints.keys() - components.keys()
            frontier = [
                n
                for n in unvisited
                if any(
                    (fingerprints[n] ^ fingerprints[m]).bit_count() <= max_distance
                    for m in frontier
                )
            ]
    return components


def make_fingerprint_df(spark, fingerprints):
    rows = [
        (doc_id, (value + 2**63) % 2**64 - 2**63)
        for doc_id, value in fingerprints.items()
    ]
    return frame(spark, "doc_id long, fingerprint long", rows)


def flip_random_bits(value, n_bits, rng):
    return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))


def test_fingerprints_and_components_match_brute_force(spark, corpus_dir, texts):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in sorted(reference_components(fingerprints, 4).items())
    ]
    assert (
        sorted(
            count_row_tuples(
                jobs.near_duplicate_components(spark, corpus_dir)
            ).elements()
        )
        == expected
    )


@pytest.mark.parametrize(
    "max_distance, block_size", [(4, 1024), (4, 3), (1, 1024), (7, 50)]
)
def test_groups_fingerprints_at_max_hamming_distance_but_not_beyond(
    spark, max_distance, block_size
):
    rng, hashes = random.Random(max_distance), []
    for _ in range(60):
        hashes.append(rng.getrandbits(64))
        for _ in range(6):
            hashes.append(
                flip_random_bits(
                    hashes[-1],
                    rng.choice([0, max_distance, max_distance, max_distance + 1]),
                    rng,
                )
            )
    rng.shuffle(hashes)
    fingerprints = dict(enumerate(hashes))
    groups_df = simhash.group_fingerprints(
        make_fingerprint_df(spark, fingerprints), max_distance, block_size
    )
    assert dict(
        groups_df.select("doc_id", "component_id").collect()
    ) == reference_components(fingerprints, max_distance)


def test_dense_cluster_does_not_expand_to_all_pairs(spark):
    fingerprints = dict(
        enumerate({1 << i | 1 << j for i in range(64) for j in range(64)})
    )
    edges_df = (
        simhash.find_near_duplicate_edges(
            make_fingerprint_df(spark, fingerprints), block_size=300
        )
        .distinct()
        .cache()
    )
    assert edges_df.count() < len(fingerprints) ** 2 / 2 / 20
    assert list(
        count_row_tuples(find_component_roots(edges_df).select("root")).values()
    ) == [len(fingerprints) - 1]


def test_long_chain_with_hashed_ids_forms_one_component(spark):
    endpoints = [F.xxhash64(F.col("id") + offset) for offset in (0, 1)]
    edges_df = spark.range(300).select(
        F.greatest(*endpoints).alias("high"), F.least(*endpoints).alias("low")
    )
    assert count_row_tuples(find_component_roots(edges_df).select("root")) == {
        (min(values(edges_df.select("low"))),): 300
    }


def test_dedup_keeps_one_document_per_group_and_preserves_columns(spark):
    long_text = prose(1, 3000)
    texts = [
        long_text,
        long_text.upper(),
        f"{long_text} more",
        None,
        " ",
        prose(2),
        prose(3),
    ]
    docs_df = make_dirty_documents(spark, texts, "fingerprint", "_digest", "leads")
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and values(deduped_df) == [0, 3, 5, 6]


def test_dedup_keeps_exactly_one_row_per_group_with_null_and_duplicate_ids(
    spark, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    a, b, c, d = map(prose, range(4))
    rows = [
        (1, a),
        (2, a),
        (2, b),
        (None, b),
        (None, c),
        (None, c.upper()),
        (3, d.upper()),
        *[(3, d)] * 50,
    ]
    deduped_df = simhash.drop_near_duplicates(
        frame(spark, "doc_id long, text string", rows)
    )
    assert count_row_tuples(deduped_df.select("doc_id", F.lower("text"))) == {
        (1, a): 1,
        (2, b): 1,
        (None, c): 1,
        (3, d): 1,
    }


def test_dedup_avoids_shuffling_text_when_duplicates_are_few(spark):
    deduped_df = simhash.drop_near_duplicates(
        documents(spark, [prose(1), prose(2), prose(1)])
    )
    assert sorted(row.doc_id for row in deduped_df.collect()) == [0, 1]
    assert "ShuffleQueryStage" not in get_formatted_plan(deduped_df)
