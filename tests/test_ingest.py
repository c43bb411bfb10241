"""Ingest, upsert, restart and streaming of post lines.

All post lines here are made up for the test, including the broken ones.
"""

import datetime as dt
import glob
import json
import os

import pytest
from tessera.sources import posts as P
from tessera.sources.tables import SCHEMAS

T0 = dt.datetime(2029, 6, 1, 0, 0, 0)


def _post(pid, uid, text, created="Fri Jun 01 00:11:12 +0000 2029"):
    return json.dumps({"created_at": created, "id_str": pid, "text": text, "user": {"id_str": uid}})


def _lines(spark):
    rows = [
        (1, "f/a", 5, _post("p1", "u1", "hello &amp; bye")),
        (2, "f/a", 1, _post("p2", "u2", "first")),
        (3, "f/b", 9, _post("p1", "u1", "hello &amp; bye")),
        (4, "f/b", 1, _post("p2", "u2", "first")),
        (5, "f/b", 2, '{"delete":{"status":{"id_str":"p9"}}}'),
        (6, "f/c", 3, '{"id_str":"p3","text":"trunc'),
        (7, "f/c", 4, '{"id_str":"p4","user":{"id_str":"u4"}}'),
        (8, "f/c", 6, _post("p5", "u5", "", created="bad date")),
        (9, "f/d", 7, "null"),
        (10, "f/d", 8, _post("p6", "u6", "late", created="Thu May 31 22:00:00 -0200 2029")),
    ]
    data = [(lid, f, T0 + dt.timedelta(minutes=m), v) for lid, f, m, v in rows]
    return spark.createDataFrame(data, SCHEMAS["post_lines"])


def _files(spark, names):
    return spark.createDataFrame([(n,) for n in names], "source_file string")


def test_a_line_is_taken_apart_once_however_posts_are_filtered(spark):
    posts = P.posts(_lines(spark)).filter("text <> '' AND user_id <> 'u1'")
    assert "try_variant_get" not in "".join(x for x in posts._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Filter" in x)
    assert sorted(r.line_id for r in posts.collect()) == [2, 4, 10]
