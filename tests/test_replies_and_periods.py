"""Stored replies against the json module, streams that go on after a stop, and periods without readable keys."""

from __future__ import annotations

import json
import re
from collections import Counter

from sheetwise.operators.repair import remove_listed
from sheetwise.operators.replies import parse_replies, reported_problems
from sheetwise.plans import benefit, hr
from sheetwise.sources.landing import landing_counts
from sheetwise.sources.tables import HR_TABLES, read_table

# Made-up replies of a model: prose, fences, several objects, broken JSON, odd members.
REPLIES = [
    None, "", "no braces", "} turned {", '{"score": 70}', 'Here: {"score": 12, "n": {"a": 1}} done', '```json\n{"score": 33, "n": {"b": {}}}\n```',
    '{"score": 1} {"score": 22}', '{"score": "x"} and {"longer": true, "score": 5}', "{broken} {'score': 3}", '[{"score": 4}]', '{"score": null}',
    '{"problems": [{"table": "a", "column": "x", "count": 3}, {"table": "a", "column": "x"}, {"table": "a", "column": 5, "count": 1}, 7, "t", null, [1]]}',
    '{"problems": [{"table": "a", "column": "x", "count": "9"}, {"table": "a", "column": "y", "count": 1.5}, {"table": null, "column": "y"}]}',
    '{"problems": {"table": "a", "column": "x"}}', '{"problems": []}', 'text {"problems": [{"table": " A", "column": "", "count": -2}]} text',
]


def parsed(text: str | None):
    try:
        value = json.loads(text or "")
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def outer(text: str | None):
    return parsed(text[text.index("{"):text.rindex("}") + 1]) if text and "{" in text and "}" in text else None


def flat(text: str | None):
    whole = [c for c in re.findall(r"\{[^{}]*\}", text or "") if parsed(c) is not None]
    return parsed(max(whole, key=len)) if whole else parsed(re.sub("```$", "", re.sub("^```json", "", (text or "").strip())))


def test_both_ways_to_find_an_object(spark):
    table = spark.createDataFrame(list(enumerate(REPLIES)), "reply_id long, reply string")
    found = {(r["reply_id"], r["mode"]): (r["parsed"], r["score"]) for r in parse_replies(table).collect()}
    for i, text in enumerate(REPLIES):
        for mode, value in (("outer", outer(text)), ("flat", flat(text))):
            score = value.get("score") if value else None
            assert found[i, mode] == (value is not None, score if isinstance(score, int) else 50), (mode, text)


def test_problems_are_counted_once_for_each_reply(spark):
    rows = [(p, "agent", kind, text) for text in REPLIES for p, kind in (("01", "k"), ("01", "k"), ("01", "other"), ("02", "k"))]
    expected: dict[tuple, list[int]] = {}
    for period, _, _, text in set(rows):
        listed = (outer(text) or {}).get("problems")
        seen = set()
        for e in listed if isinstance(listed, list) else []:
            if isinstance(e, dict) and isinstance(e.get("table"), str) and isinstance(e.get("column"), str):
                key = (period, e["table"], e["column"])
                counts = expected.setdefault(key, [0, 0, 0])
                counts[0] += 1
                counts[1] += key not in seen
                counts[2] += e["count"] if isinstance(e.get("count"), int) else 0
                seen.add(key)
    found = reported_problems(spark.createDataFrame(rows, "period string, agent string, prompt_kind string, reply string")).collect()
    assert {tuple(r)[:3]: list(r)[3:] for r in found} == expected and expected


def test_periods_without_readable_keys_have_rows(spark, tiny, tmp_path):
    for name in HR_TABLES:
        table = read_table(spark, tiny, name)
        if name == "roster":
            table = table.unionByName(table.limit(1).selectExpr(*[c for c in table.columns if c not in ("period", "matricula")],
                                                                "'2031-01' period", "'unreadable' matricula"))
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    metrics = {r["period"]: r for r in benefit.run_metrics(spark, str(tmp_path)).collect()}
    assert len(metrics) == 13 and metrics["2031-01"]["analysed"] == 0 == metrics["2031-01"]["total"]
    flow = {r["period"]: r for r in benefit.headcount_flow(spark, str(tmp_path)).collect()}
    assert len(flow) == 13 and flow["2031-01"]["roster_size"] == 0 < flow["2031-01"]["vanished"]


def test_any_list_removes_an_employee(spark):
    roster = spark.createDataFrame([("01", 1), ("01", 2), ("02", 1)], "period string, employee_id long")
    lists = spark.createDataFrame([("01", 1, "a new list")], "period string, employee_id long, list_name string")
    assert sorted(map(tuple, remove_listed(roster, lists).collect())) == [("01", 2), ("02", 1)]
    assert remove_listed(roster, lists, ["intern"]).count() == 3


def test_all_checks_together_find_what_each_finds_alone(spark, odd):
    found = sorted(map(str, hr.validation_run(spark, odd).collect()))
    single = [hr.required_field_issues, hr.range_issues, hr.date_issues, hr.conflict_issues, hr.duplicate_key_issues,
              hr.vacation_limit_issues, hr.union_coverage_issues]
    rows = [r for job in single for r in job(spark, odd).collect()]
    assert found == sorted(map(str, rows)) and found
    summary = hr.issue_summary(spark, odd).collect()
    counts = Counter((r["period"], r["severity"]) for r in rows)
    assert {(r["period"], r["severity"]): r["issues"] for r in summary if r["issues"]} == counts
    assert all(r["stop"] == bool(counts[r["period"], "critical"]) for r in summary)
