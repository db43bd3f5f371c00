"""Tests for near-duplicate grouping against a brute-force all-pairs comparison."""

import random
from itertools import combinations

from mixlake.llm import queries
from mixlake.llm.components import connected_components
from mixlake.llm.near_duplicates import (
    ChosenPathConfig,
    drop_near_duplicates,
    assign_cells_by_head,
    near_duplicate_groups,
)
from mixlake.llm.tables import BROADCAST_ROWS_SETTING
from mixlake.operators.frames import create_local_df
from mixlake.statements import load_statement
from tests.comparing import assert_matches_sql, collect_rows
from tests.llm.texts import make_documents, generate_text, table, words


def brute_force_near_duplicates(texts):
    shingle_sets = []
    for text in texts:
        tokens = (text or "").encode().lower().split()
        shingle_sets.append(
            {
                tuple(tokens[i : i + 5])
                for i in range(max(len(tokens) - 4, bool(tokens)))
            }
        )
    group_ids = list(range(len(shingle_sets)))
    for a, b in combinations(range(len(shingle_sets)), 2):
        if shingle_sets[a] and 100 * (
            overlap := len(shingle_sets[a] & shingle_sets[b])
        ) >= 75 * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap):
            low, high = sorted((group_ids[a], group_ids[b]))
            group_ids = [
                low if group_id == high else group_id for group_id in group_ids
            ]
    return [
        (i, len(shingles), group_ids[i], group_ids[i] == i)
        for i, shingles in enumerate(shingle_sets)
    ]


def mutate_text(base_tokens, num_edits, seed):
    rng = random.Random(seed)
    tokens = list(base_tokens)
    for position in rng.sample(range(len(tokens)), num_edits):
        tokens[position] = f"edit{rng.random()}"
    return " ".join(tokens)


def test_matches_brute_force_on_edge_cases_transitive_chains_and_exact_threshold(spark):
    boundary_tokens = [f"w{i}" for i in range(200)]
    chain_tokens = [f"c{i}" for i in range(400)]
    long_doc_tokens = words(150_000, 1)
    texts = [
        None,
        None,
        "",
        " \t\n",
        "One",
        "oNE ",
        "one two",
        "É",
        "é",
        "a b",
        "a\x0bb",
        "a b",
        "x " * 9,
        "x " * 5,
    ]
    texts += [
        " ".join(boundary_tokens[:79]),
        " ".join(boundary_tokens[:104]),
        " ".join(boundary_tokens[96:200]),
        " ".join(boundary_tokens[122:200]),
    ]
    texts += [
        " ".join(chain_tokens[start : start + 100])
        for start in random.Random(0).sample(range(0, 300, 10), 30)
    ]
    texts += [
        " ".join(long_doc_tokens),
        mutate_text(long_doc_tokens, 2000, 0),
        " ".join(long_doc_tokens[:80_000]),
    ]
    expected = brute_force_near_duplicates(texts)
    assert [row[2] for row in expected[14:18]] == [14, 14, 16, 17]
    assert (
        sorted(collect_rows(near_duplicate_groups(make_documents(spark, texts))))
        == expected
    )


def test_large_clusters_near_threshold_with_forced_branching_and_tiling(
    spark, configure
):
    configure({BROADCAST_ROWS_SETTING: 0})
    base_tokens = words(120, 2)
    passage = generate_text(60, 3)
    texts = [mutate_text(base_tokens, 2 + seed % 3, seed) for seed in range(90)] + [
        passage
    ] * 40
    texts += [
        f"{passage} {generate_text(15 + seed % 20, 100 + seed)}" for seed in range(60)
    ]
    groups = near_duplicate_groups(
        make_documents(spark, texts),
        ChosenPathConfig(block_documents=8, leaf_blocks=2, max_descents=2),
    )
    assert sorted(collect_rows(groups)) == brute_force_near_duplicates(texts)


def test_deduplication_keeps_one_row_per_group_and_rows_with_null_ids(spark):
    duplicate_text = generate_text(80, 4)
    unique_text = generate_text(80, 5)
    docs = table(
        spark,
        [
            (7, duplicate_text),
            (7, duplicate_text),
            (9, duplicate_text + " more"),
            (None, duplicate_text),
            (3, unique_text),
            (4, None),
            (5, None),
        ],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted(row[0] or 0 for row in collect_rows(deduplicated)) == [0, 3, 4, 5, 7]


def test_assign_cells_packs_large_groups_into_bounded_cells_and_isolates_long_texts(
    spark,
):
    config = ChosenPathConfig()
    large_group = [(doc_id, 100, 0) for doc_id in range(10, 3010)]
    rows = [
        *large_group,
        *((doc_id, 2 * config.cell_shingles, 1) for doc_id in range(4000, 4020)),
        (5000, 7, 2),
    ]
    members = create_local_df(
        spark, rows, "doc_id bigint, n_shingles bigint, head bigint"
    ).repartition(4, "doc_id")
    cells = [row.cell for row in assign_cells_by_head(members, config).collect()]
    assert sorted(
        (doc_id, head) for head, *member_ids in cells for doc_id in member_ids
    ) == [(row[0], row[2]) for row in rows]
    assert max(map(len, cells)) == 1 + config.cell_documents
    assert (
        sum(cell[0] == 0 for cell in cells)
        <= len(large_group) / config.cell_documents + 4
    )
    assert {len(cell) for cell in cells if cell[0] == 1} == {2}


def test_higher_recall_or_lower_threshold_requires_more_trees():
    assert (
        ChosenPathConfig(recall=0.9).trees
        < ChosenPathConfig().trees
        < ChosenPathConfig(percent=60).trees
    )


def test_connected_components_on_randomly_ordered_path_graph(spark):
    path = random.Random(1).sample(range(40), 40)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:], strict=False)] + [
        (51, 50)
    ]
    components = connected_components(
        create_local_df(spark, edges, "high bigint, low bigint")
    )
    assert sorted(collect_rows(components)) == [(node, 0) for node in range(1, 40)] + [
        (51, 50)
    ]


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.near_duplicates(spark, data_dir),
        load_statement("near_duplicate_groups"),
        data_dir,
    )
