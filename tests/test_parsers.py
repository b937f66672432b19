"""Raw-line parsers: layouts, quarantines and shipped-twice copies."""

from logloom.sources import lines as L


def test_access_log_layout_and_quarantine(spark):
    # Made-up log lines covering each malformed shape.
    good = "10.0.0.1#-#u1#04/Mar/2026:05:05:05 +0800#GET /a?q=%C3%A9 HTTP/1.1#200#512"
    rows = [
        (1, good),
        (1, good),                                                    # shipped twice
        (2, "10.0.0.2#id#-#t#POST /b HTTP/1.0 extra#+404#-7#x"),       # extra parts and fields
        (3, "10.0.0.3#-#-#t#GET /c HTTP/1.1#200#12##"),               # trailing '#'s
        (4, "10.0.0.4#-#-#t#GET /d#200#5"),                            # two-part request
        (5, "10.0.0.5#-#-#t#GET /e HTTP/1.1#2O0#5"),                   # letter in status
        (6, "10.0.0.6#-#-#t#GET /f HTTP/1.1#200#5\r"),                 # carriage return
        (7, "10.0.0.7#-#-#t#GET /g HTTP/1.1#200#-"),                   # size '-'
        (8, ""),                                                       # empty
        (9, "10.0.0.9#-#-#t"),                                         # truncated
        (10, "10.0.0.10#-#-#t#GET /h#x HTTP/1.1#200#5"),               # '#' inside the request
        (11, "10.0.0.11#-#-#t#GET /i HTTP/1.1#99999999999#5"),         # status beyond 32 bits
    ]
    raw = spark.createDataFrame(rows, "line_id bigint, line string")
    parsed = L.parse_access_log(raw)
    got = {r["line_id"]: r for r in parsed.rows.collect()}
    assert sorted(got) == [1, 2, 3]
    assert got[1]["endpoint"] == "/a?q=%C3%A9" and got[1]["content_size"] == 512
    assert got[2]["response_code"] == 404 and got[2]["content_size"] == -7 and got[2]["protocol"] == "HTTP/1.0"
    assert got[3]["content_size"] == 12
    bad = sorted(r["line_id"] for r in parsed.quarantine.collect())
    assert bad == [4, 5, 6, 7, 8, 9, 10, 11]


def test_visit_log_needs_four_fields(spark):
    # Made-up visit lines.
    rows = [(1, "1.1.1.1\t2026-03-01\thome\triverton"), (2, "1.1.1.1\t2026-03-01\thome\t"),
            (3, "1.1.1.1\t2026-03-01\ta_b/c\tRiverton \textra"), (4, ""), (4, "")]
    parsed = L.parse_visit_log(spark.createDataFrame(rows, "line_id bigint, line string"))
    got = {r["line_id"]: r for r in parsed.rows.collect()}
    assert sorted(got) == [1, 3]
    assert got[3]["page"] == "a_b/c" and got[3]["city"] == "Riverton "
    assert sorted(r["line_id"] for r in parsed.quarantine.collect()) == [2, 4]


def test_people_typed_trims_age_only(spark):
    # Made-up people lines.
    rows = [(1, " Ann ,\t17 "), (2, "Bob,017"), (3, "Cy,n/a"), (4, "Di"), (5, "Ed,18,x"), (6, ""),
            (7, "Fay,+19"), (8, "Gus,")]
    parsed = L.parse_people_typed(spark.createDataFrame(rows, "line_id bigint, line string"))
    got = {r["line_id"]: (r["name"], r["age"]) for r in parsed.rows.collect()}
    assert got == {1: (" Ann ", 17), 2: ("Bob", 17), 5: ("Ed", 18), 7: ("Fay", 19)}
    assert sorted(r["line_id"] for r in parsed.quarantine.collect()) == [3, 4, 6, 8]


def test_people_dynamic_keeps_every_line(spark):
    rows = [(1, "Ann,17,x"), (2, ""), (3, "Bo"), (4, ",,")]
    out = L.parse_people_dynamic(spark.createDataFrame(rows, "line_id bigint, line string"), ["a", "b"])
    got = {r["line_id"]: (r["a"], r["b"]) for r in out.collect()}
    assert got == {1: ("Ann", "17"), 2: ("", None), 3: ("Bo", None), 4: (None, None)}


def test_student_json(spark):
    # Made-up roster objects, including a pretty-printed one and a cut-off one.
    rows = [
        (1, "m", '{"name": "A", "age": 20, "classID": 1, "gender": "male", "isnew": "yes"}'),
        (2, "m", '{\n  "age": "21",\n  "name": "B",\n  "address": {"city": "x", "state": null}\n}'),
        (3, "m", '{"name": "C", "age": 2.5, "classID": "one"}'),
        (4, "m", '{"name": "D", "age": 2'),
        (5, "m", '[1, 2]'),
        (6, "m", '{"name": null}'),
    ]
    parsed = L.parse_student_json(spark.createDataFrame(rows, "line_id bigint, file string, line string"))
    got = {r["line_id"]: r for r in parsed.rows.collect()}
    assert sorted(got) == [1, 2, 3, 6]
    assert got[1]["age"] == 20 and got[1]["classID"] == 1
    assert got[2]["age"] == 21 and got[2]["address"]["city"] == "x" and got[2]["address"]["state"] is None
    assert got[3]["age"] is None and got[3]["classID"] is None
    assert got[6]["name"] is None
    assert sorted(r["line_id"] for r in parsed.quarantine.collect()) == [4, 5]


def test_product_events_time_and_fields(spark):
    rows = [(1, "2026-03-01-00:24:56,tools,pro-tent"), (2, "2026-03-01 00:24:56,tools,pro-tent"),
            (3, "2026-03-01-00:24:56,TOOLS, x"), (4, "2026-03-01-00:24:56,tools")]
    out = L.parse_product_events(spark.createDataFrame(rows, "event_id bigint, line string"))
    got = {r["event_id"]: r for r in out.collect()}
    assert sorted(got) == [1, 3]
    assert str(got[1]["event_time"]) == "2026-03-01 00:24:56"
    assert got[3]["category"] == "TOOLS" and got[3]["product"] == " x"


def test_product_count_lines(spark):
    rows = [(1, "ip,c,p, 7"), (2, "ip,c,p,12.0"), (3, "ip,c,p,n/a"), (4, "ip,c,p,"), (5, "ip,c,p,3,x"),
            (5, "ip,c,p,3,x")]
    out = L.product_count_lines(spark.createDataFrame(rows, "line_id bigint, line string"))
    assert sorted((r["line_id"], r["count"]) for r in out.collect()) == [(1, 7), (5, 3)]


def test_only_single_json_objects_are_accepted(spark):
    from logloom.sources.lines import parse_student_json
    bad = ['{"name":"a"} {"name":"b"}', '{"name":"a"}}', "{'name':'a'}", '{"name":"a\tb"}', "[]", "3", "", "null", '{"name":"a"}, {"name":"b"}']
    good = ['{"name":"a"}', ' {"name": "b",\n "age": 3} ', "{}"]
    rows = spark.createDataFrame([(i, "f", t) for i, t in enumerate(good + bad)], "line_id bigint, file string, line string")
    parsed = parse_student_json(rows)
    assert sorted(r["line_id"] for r in parsed.rows.collect()) == [0, 1, 2]
    assert parsed.quarantine.count() == len(bad)
