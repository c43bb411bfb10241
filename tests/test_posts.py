from tessera.sources.posts import posts


def test_a_repeated_member_name_keeps_its_last_value(spark):
    # Made-up lines: posts with repeated, missing and wrongly typed members, and what isn't one object.
    good = '{"id_str": "1", "text": "a", "user": {"id_str": "9"}, "text": "b"}'
    values = [good, f" \t{good} ", f"{good}{good}", f'{good},"x"', f"[{good}]", "﻿" + good, good.replace('"1"', "1"), "{}", "", "null"]
    lines = spark.createDataFrame(list(enumerate(values)), "line_id long, value string")
    assert sorted(map(tuple, posts(lines).collect())) == [(0, "1", "9", "b"), (1, "1", "9", "b")]
