"""Test deletion-neighbourhood line deduplication against brute-force pairwise comparison."""

from os.path import commonprefix
from random import Random

import pytest

from hydrostar.llm.line_dedup import dedup_lines
from tests.compare import assert_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, make_random_text


def is_within_edit_distance(left, right, max_edits):
    prefix_len = len(commonprefix([left, right]))
    left, right = left[prefix_len:], right[prefix_len:]
    if not (left and right and max_edits):
        return max(len(left), len(right)) <= max_edits
    return any(
        is_within_edit_distance(left[i:], right[j:], max_edits - 1)
        for i, j in ((1, 1), (1, 0), (0, 1))
    )


def reference_line_dedup(rows, max_edits):
    seen = []
    for doc_id, text in sorted(rows):
        lines = (text or "").split("\n")
        retained_lines = []
        for line in lines:
            is_blank = not line.strip(" \t\r\x0b\x0c")
            if is_blank or not any(
                is_within_edit_distance(line, seen_line, max_edits)
                for seen_line in seen
            ):
                retained_lines.append(line)
            seen += [] if is_blank else [line]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def apply_random_edits(rng, line):
    for _ in range(rng.randrange(4)):
        pos = rng.choice([0, len(line) // 2, len(line), rng.randint(0, len(line))])
        line = line[:pos] + rng.choice(["", "a", "😀"]) + line[pos + rng.randrange(2) :]
    return line


@pytest.mark.parametrize(("edits", "longest"), [(0, 9), (1, 40), (2, 4)])
def test_matches_brute_force(spark, at_scale, edits, longest):
    rng = Random(edits)
    base_lines = [
        make_random_text(rng, rng.randint(1, longest), "abé") for _ in range(25)
    ]
    base_lines = ["", "a", "aaaa", *base_lines, *base_lines[-1:] * 12]
    texts = [
        "\n".join(apply_random_edits(rng, s) for s in rng.choices(base_lines, k=8))
        for _ in range(60)
    ]
    rows = list(enumerate([*EDGE_CASE_TEXTS, *texts], start=-9))
    assert_rows(
        dedup_lines(documents(spark, rows), edits), reference_line_dedup(rows, edits)
    )


def test_handles_long_lines_duplicate_rows_and_null_ids(spark):
    long_line = make_random_text(Random(3), 40_000)
    rows = [
        (1, long_line),
        (1, long_line),
        (2, f"{long_line[:-9]}#{long_line[-9:]}\nnew"),
        (3, f"#{long_line}#"),
    ]
    expected = [
        (1, long_line, 1, 0),
        (1, long_line, 1, 0),
        (2, "new", 2, 1),
        (3, f"#{long_line}#", 1, 0),
    ]
    assert_rows(dedup_lines(documents(spark, [*rows, (None, "new")])), expected)


def test_empty_table(spark):
    assert dedup_lines(documents(spark, [])).isEmpty()
