import random

import numpy as np
import pytest

from encore.llm import alignment
from encore.llm.alignment import PatternIndex
from encore.llm.decontamination import (
    MatchConfig,
    find_leaks,
    build_leak_report,
    drop_contaminated,
)
from tests.compare import NO_BROADCAST_CONFIG, collect_sorted, new_session
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_df,
    prose,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def min_edit_distance(pattern: list[int], text: list[int]) -> int:
    costs = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, start=1):
        prev_costs, costs = costs, [i]
        for j, text_char in enumerate(text):
            costs.append(
                min(
                    prev_costs[j] + (pattern_char != text_char),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return min(costs)


@pytest.mark.parametrize(
    ("q", "edit_rate", "most_hits"),
    [(3, 0.2, 2**21), (4, 0.1, 50), (2, 0.4, 2**21), (5, 0, 50)],
)
def test_qgram_search_matches_brute_force_alignment(
    monkeypatch, q, edit_rate, most_hits
):
    monkeypatch.setattr(alignment, "_MOST_HITS", most_hits)
    rng = random.Random(q)
    patterns = [rng.choices(range(4), k=rng.randint(8, 30)) for _ in range(12)] + [
        [1] * 20
    ]
    texts = [[], [1] * 300]
    for pattern in patterns * 4:
        text = list(pattern)
        for _ in range(rng.randint(0, 6)):
            position = rng.randrange(len(text))
            text[position : position + rng.randint(0, 1)] = rng.choices(
                range(4), k=rng.randint(0, 1)
            )
        texts.append(
            rng.choices(range(4), k=rng.choice([0, 25]))
            + text
            + rng.choices(range(4), k=rng.choice([0, 9]))
        )

    index = PatternIndex.build(
        [np.array(pattern, np.uint32) for pattern in patterns], q, edit_rate
    )
    matches = index.search(
        np.array(sum(texts, []), np.uint32), np.cumsum([0, *map(len, texts)])
    )
    distances = (
        (t, p, min_edit_distance(pattern, text))
        for t, text in enumerate(texts)
        for p, pattern in enumerate(patterns)
    )
    assert list(zip(*matches[:3])) == [
        (t, p, edits) for t, p, edits in distances if edits <= index.budgets[p]
    ]


def has_partial_match(
    pattern: list[int], text: list[int], min_length: int, edit_rate: float
) -> bool:
    min_length = min(min_length, len(pattern))
    positions = np.arange(len(text) + 1)
    mismatches = np.not_equal.outer(pattern, text)
    costs = np.zeros((len(pattern) + 1, len(text) + 1), int)
    for length in range(1, len(pattern) + 1):
        prev_costs, costs = costs[:-1], costs[:-1] + 1
        costs[:, 1:] = np.minimum(
            costs[:, 1:], prev_costs[:, :-1] + mismatches[length - 1 :]
        )
        costs = np.minimum.accumulate(costs - positions, axis=1) + positions
        if length >= min_length and costs.min() <= length * edit_rate:
            return True
    return False


@pytest.mark.parametrize(
    ("q", "edit_rate", "least", "most"),
    [(8, 0.1, 80, 4096), (3, 0.2, 20, 4096), (4, 0.1, 20, 16), (5, 0, 12, 16)],
)
def test_partial_search_matches_brute_force_alignment(
    monkeypatch, q, edit_rate, least, most
):
    monkeypatch.setattr(alignment, "_MOST_HITS", most)
    monkeypatch.setattr(alignment, "_MOST_ROWS", most)
    rng = random.Random(q)
    patterns = [
        rng.choices(range(5), k=rng.randint(least // 2, 4 * least)) for _ in range(5)
    ] + [[1] * 2 * least]
    texts = [[], [1] * 300]
    for pattern in patterns * 10:
        text = pattern[rng.randint(0, max(len(pattern) - least, 0)) :][
            : rng.randint(least - 5, 3 * least)
        ]
        for _ in range(rng.randint(0, int(3 * edit_rate * len(text)) + 1)):
            position = rng.randrange(len(text))
            text[position : position + rng.randint(0, 1)] = rng.choices(
                range(5), k=rng.randint(0, 1)
            )
        texts.append(
            rng.choices(range(5), k=rng.choice([0, 25]))
            + text
            + rng.choices(range(5), k=rng.choice([0, 9]))
        )

    index = PatternIndex.build(
        [np.array(pattern, np.uint32) for pattern in patterns], q, edit_rate, least
    )
    matches = index.search(
        np.array(sum(texts, []), np.uint32), np.cumsum([0, *map(len, texts)])
    )
    pairs = np.ndindex(len(texts), len(patterns))
    assert set(zip(*matches[:2])) == {
        (t, p)
        for t, p in pairs
        if has_partial_match(patterns[p], texts[t], least, edit_rate)
    }
    for t, p, edits, _, offset, length in zip(*matches[:6]):
        assert (
            min_edit_distance(patterns[p][offset : offset + length], texts[t])
            == edits
            <= length * edit_rate
        )


def test_detects_excerpts_at_every_offset(spark):
    rng = random.Random(2)
    item = prose(rng, 70).lower().replace(".", "")
    excerpts = []
    for length in (80, 128, 150):
        for start in range(len(item) - length + 1):
            exact, max_edits = item[start : start + length], length // 10
            # Inject the maximum allowed number of synthetic typos, either evenly spaced or clustered in the middle.
            spaced_typos = "".join(
                "x" if position % 10 == 8 else char
                for position, char in enumerate(exact)
            )
            excerpts += [
                exact,
                spaced_typos,
                exact[: length // 2]
                + "x" * max_edits
                + exact[length // 2 + max_edits :],
            ]
    docs = make_df(
        spark,
        enumerate(
            f"{prose(rng, 9, 'east')}ю{excerpt}ю{prose(rng, 9, 'east')}"
            for excerpt in excerpts
        ),
    )
    assert (
        drop_contaminated(
            docs, find_leaks(docs, make_df(spark, [(1, item)], ITEMS_SCHEMA))
        ).count()
        == 0
    )


def test_reports_each_leaked_passage_of_a_long_item(spark):
    item = prose(random.Random(3), 3000).lower().replace(".", "")
    docs = make_df(spark, [(1, f"{item[9001:9101]}ю{item[4050:4140]}")])
    leaks = find_leaks(docs, make_df(spark, [(1, item)], ITEMS_SCHEMA))
    assert collect_sorted(leaks, "item_offset", "length", "edits", "end") == [
        (4050, 90, 0, 191),
        (9001, 100, 0, 100),
    ]


@pytest.fixture(scope="module")
def planted():
    rng = random.Random(1)
    items = [
        (item_id, prose(rng, 50, language))
        for item_id, language in enumerate(["north", "east", "south"])
    ]
    first, second, third = (text for _, text in items)
    # Inject synthetic typos to exercise fuzzy matching.
    with_typos = "".join(
        "x" if position % 17 == 3 else char for position, char in enumerate(third)
    )
    docs = [
        (1, f"😀 {first}"),
        (2, prose(rng, 30) + second.upper().replace(" ", " \n ") + prose(rng, 30)),
        (3, with_typos),
        (4, prose(rng, 200_000) + first[:200]),
        (5, first[:60] + prose(rng, 100)),
        (6, "Yes. " + prose(rng, 300)),
        (6, third),
        (None, second),
    ]
    return docs + EDGE_CASE_ROWS, [
        *items,
        items[0],
        (7, "Yes."),
        (8, None),
        (9, ""),
        (None, prose(rng, 20)),
    ]


def test_flags_contaminated_documents_and_keeps_clean_ones(spark, planted):
    docs = with_conflicting_columns(
        make_df(spark, planted[0]), "item_id", "row_key", "edits"
    )
    leaks = find_leaks(
        docs,
        with_conflicting_columns(
            make_df(spark, planted[1], ITEMS_SCHEMA), "doc_id", "codes"
        ),
    )
    report = build_leak_report(docs, leaks)
    assert report.count() == len(planted[0])
    expected = [(None, [1]), (1, [0]), (2, [1]), (3, [2]), (4, [0]), (6, [2])]
    assert (
        collect_sorted(report.filter("contaminated"), "doc_id", "item_ids") == expected
    )
    assert (
        collect_by_id(report)[2].min_edits == 0
        and collect_by_id(report)[3].min_edits >= 7
    )
    assert max(collect_sorted(leaks.filter("doc_id = 1"), "end")) == (
        len(planted[0][0][1]) - 1,
    )

    clean_docs = drop_contaminated(docs, leaks)
    assert clean_docs.columns == docs.columns
    assert collect_sorted(clean_docs, "doc_id", "text") == collect_sorted(
        make_df(spark, planted[0][4:6] + EDGE_CASE_ROWS)
    )


def test_report_is_independent_of_block_size_and_join_strategy(spark, planted):
    def collect_report(session, config):
        docs = make_df(session, planted[0])
        return collect_sorted(
            build_leak_report(
                docs,
                find_leaks(docs, make_df(session, planted[1], ITEMS_SCHEMA), config),
            )
        )

    assert collect_report(
        new_session(spark, NO_BROADCAST_CONFIG), MatchConfig(block_passages=6)
    ) == collect_report(spark, MatchConfig())


def test_handles_empty_inputs(spark, planted):
    docs = make_df(spark, EDGE_CASE_ROWS)
    empty_docs = make_df(spark, [])
    assert drop_contaminated(
        docs, find_leaks(docs, make_df(spark, [], ITEMS_SCHEMA))
    ).count() == len(EDGE_CASE_ROWS)
    assert build_leak_report(
        empty_docs, find_leaks(empty_docs, make_df(spark, planted[1], ITEMS_SCHEMA))
    ).isEmpty()
