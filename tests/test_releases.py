"""Archives, version history, pseudonyms, peak rates and misspellings: hand-worked rows, laws and reference SQL."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import random
import re
from pathlib import Path

import pytest

from edittally.operators.activity import peak_rates
from edittally.operators.feed import version_history
from edittally.operators.pseudonyms import pseudonymise
from edittally.operators.spelling import misspellings
from edittally.plans import corpus_queries, edit_log_queries, edit_log_sql, feed_queries, feed_sql, releases, text_sql
from tests.compare import assert_same

CASES = [
    (edit_log_queries.edit_log_archive, edit_log_sql.EDIT_LOG_ARCHIVE_SQL),
    (feed_queries.edit_version_history, feed_sql.EDIT_VERSION_HISTORY_SQL),
    (feed_queries.editor_peak_rates, feed_sql.EDITOR_PEAK_RATES_SQL),
    (corpus_queries.misspellings, text_sql.MISSPELLINGS_SQL),
]
LOG = "file_name string, byte_offset long, line string"


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, tables, query, reference):
    tables_dir = f"{data_root}/{tables}"
    assert_same(query(spark, tables_dir), reference, tables_dir)


def test_archives_give_every_file_back(spark, scratch):
    files = {
        "edits/2024-01-31/b": ["1 2 3 4", "", "  ", "é\t5"],
        "edits/2024-01-31/a": ["x", "x"],
        "edits/2024-01-02/z": [""],
        "edits/2024-02-01/a": ["last"],
        "notes": ["no date"],
    }
    rows = [(name, sum(len(x.encode()) + 1 for x in lines[:i]), line) for name, lines in files.items() for i, line in enumerate(lines)]
    random.Random(1).shuffle(rows)
    out = f"{scratch}/out"
    releases.archive_edit_log(spark.createDataFrame(rows, LOG).repartition(5), out)
    catalogue = {r.file_name: r for r in spark.read.parquet(f"{out}/catalogue").collect()}
    for name, lines in files.items():
        row = catalogue[name]
        data = Path(f"{out}/archives/{row.archive_name}").read_bytes()
        assert data[row.start_byte : row.start_byte + row.bytes].decode() == "".join(f"{x}\n" for x in lines)
        assert row.lines == len(lines)
    assert {p.name for p in Path(f"{out}/archives/edits").glob("*.log")} == {"2024-01.log", "2024-02.log"}
    assert catalogue["notes"].archive_name == "undated.log"
    with pytest.raises(FileExistsError):
        releases.archive_edit_log(spark.createDataFrame(rows, LOG), out)


def test_versions_follow_changes_and_set_contradictions_aside(spark, scratch):
    def at(minute):
        return dt.datetime(2024, 1, 1, 0, minute, tzinfo=dt.timezone.utc)

    rows = [
        (1, at(1), "a", ["t"]), (1, at(2), "a", ["t"]), (1, at(3), None, ["t"]), (1, at(4), None, ["t"]), (1, at(5), "a", ["t"]), (1, at(5), "a", ["t"]),
        (2, at(1), "a", []), (2, at(1), "b", []), (2, at(2), "b", []),
        (3, at(9), None, None),
    ]
    events = spark.createDataFrame(rows, "edit_id long, ingest_ts timestamp, comment string, tags array<string>")
    versions, aside = version_history(events)
    got = {(r.edit_id, r.version, r.comment, r.valid_from.minute, r.valid_to and r.valid_to.minute) for r in versions.collect()}
    assert got == {(1, 1, "a", 1, 3), (1, 2, None, 3, 5), (1, 3, "a", 5, None), (3, 1, None, 9, None)}
    assert sorted(r.edit_id for r in aside.collect()) == [2, 2, 2]
    releases.keep_version_history(events, f"{scratch}/out")
    assert spark.read.parquet(f"{scratch}/out/versions").count() == 4 and spark.read.parquet(f"{scratch}/out/quarantine").count() == 3
    assert version_history(events.limit(0))[0].count() == 0


def test_pseudonyms_keep_everything_but_the_user(spark, scratch):
    secret = b"made up for this test"
    texts = ["1 2 3 4", "01 2", "1", "", " \t", "  1\x0b 7 ", "% 1 2", "1\t1 1"]
    lines = spark.createDataFrame([("f", i, text) for i, text in enumerate(texts)], LOG)

    def expected(text):
        return re.sub(r"[^ \t\n\x0b\f\r]+", lambda m: hmac.new(secret, m[0].encode(), hashlib.sha256).hexdigest()[:40], text, count=1)

    renamed = pseudonymise(lines, secret)
    assert [r.line for r in renamed.orderBy("byte_offset").collect()] == [expected(text) for text in texts]
    assert "made up" not in renamed._jdf.queryExecution().toString()
    assert pseudonymise(lines, b"another").where("byte_offset = 0").first().line != expected(texts[0])
    with pytest.raises(ValueError):
        pseudonymise(lines, b"")
    releases.release_edit_log(lines, f"{scratch}/out", secret)
    assert sorted(r.value for r in spark.read.text(f"{scratch}/out").collect()) == sorted(map(expected, texts))


def test_edit_counts_survive_pseudonyms(spark, data_root):
    from edittally.operators.counts import user_edit_counts
    from edittally.operators.editlog import parse_edit_log

    tables = f"{data_root}/odd"
    before = edit_log_queries.user_counts(spark, tables).collect()
    after = user_edit_counts(parse_edit_log(edit_log_queries.pseudonymous_edit_log(spark, tables))).collect()
    assert sorted(r.cnt for r in before) == sorted(r.cnt for r in after)


def test_peaks_cross_the_hour_and_end_before_it_is_full(spark):
    start = dt.datetime(1969, 12, 31, 23, 30, tzinfo=dt.timezone.utc)
    seconds = {1: [0, 1800, 3599, 3600], 2: [0, 3600, 7200], 3: [5, 5, 5], None: [0, 0]}
    rows = [(user, start + dt.timedelta(seconds=s)) for user, times in seconds.items() for s in times] + [(4, None)]
    got = peak_rates(spark.createDataFrame(rows, "user_id long, edit_ts timestamp")).selectExpr("user_id", "peak_edits", "unix_seconds(peak_start) + 1800")
    assert {tuple(r) for r in got.collect()} == {(1, 3, 0), (2, 1, 0), (3, 3, 5)}


def test_suggestions_match_a_comparison_of_all_words(spark):
    draw = random.Random(3)
    words = {"".join(draw.choice("abé") for _ in range(draw.randint(1, 6))): draw.choice([1, 2, 9, 10, 20, 200]) for _ in range(400)}

    def neighbours(a, b):
        a, b = sorted((a, b), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    want = set()
    for word, n in words.items():
        near = [(-m, other.encode(), other) for other, m in words.items() if m >= 10 * n and neighbours(word, other)]
        if len(word) >= 4 and near:
            want.add((word, n, min(near)[2], -min(near)[0]))
    got = misspellings(spark.createDataFrame(list(words.items()), "word string, cnt long"))
    assert want and {tuple(r) for r in got.collect()} == want
