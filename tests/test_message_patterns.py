"""Message patterns, against a direct calculation."""

import random
import re
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from fleetpulse.plans.logs import message_patterns
from fleetpulse.sources.tables import SCHEMAS, read_table


def plain(rows, most=10):
    masked, groups = [], defaultdict(set)
    for r in rows:
        words = [w if not re.search("[0-9]", w) or re.fullmatch("[A-Z]{2,}-[0-9]+:?", w) else "<*>" for w in re.findall("[^ \t]+", r.line)]
        if words:
            masked.append((r, words))
            for i, w in enumerate(words):
                groups[r.kind, len(words), words[0], i].add(w)
    found = defaultdict(list)
    for r, words in masked:
        text = " ".join("<*>" if len(groups[r.kind, len(words), words[0], i]) > most else w for i, w in enumerate(words))
        found[r.kind, text].append((r.collected_at, r.run_id, r.line_no, r.source))
    return sorted((*k, len(v), len({x[3] for x in v}), min(v)[0], min(v)[3], min(v)[1], min(v)[2], max(v)[0]) for k, v in found.items())


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_patterns_of_stored_lines(spark, data_dir, which):
    lines = read_table(spark, f"{data_dir}/{which}", "collected_lines")
    assert sorted(map(tuple, message_patterns(lines).collect())) == plain(lines.collect())


def test_the_order_of_lines_does_not_matter(spark):
    # lines made up for the test
    texts = ([f"user u{chr(97 + i)} connected from  host{i}" for i in range(11)] + [f"user {w} left" for w in "abcdefghij"]
             + ["ORA-00600: internal", "ORA-00600x internal", " \t", "", "a<*>\tb", "x 7", "X 8"])
    rows = [(i, "script", f"s{i % 3}", datetime(2026, 3, 1) + timedelta(hours=i % 5), i, t) for i, t in enumerate(texts * 2)]
    for _ in range(2):
        random.Random(4).shuffle(rows)
        lines = spark.createDataFrame(rows, SCHEMAS["collected_lines"])
        assert sorted(map(tuple, message_patterns(lines).collect())) == plain(lines.collect())
