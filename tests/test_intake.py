"""CSV files with awkward values and records that don't fit their header, made up for the test."""

import json
import glob

from fleetcycles.sources.intake import read_records, take_in
from fleetcycles.sources.sinks import latest_run

HEAD = "remark,task_id,vehicle_id,time_task_created,time_task_resolved"


def write(folder, name, text):
    with open(f"{folder}/{name}", "w", newline="", encoding="utf-8") as out:
        out.write(text)


def test_values_come_back_exactly(spark, scratch):
    write(scratch, "deployments_20260302.csv", "\n".join([
        HEAD, '"a ""b"", c\nd",t1," v,1 ",,""', "\\, x,t2,\\N,é,\t", '"only ""quotes""",t3,"\r\n","""","a\\""b"', ""]))
    rows = read_records(spark, scratch).orderBy("task_id").collect()
    assert [tuple(r)[:5] for r in rows[1:]] == [
        ('a "b", c\nd', "t1", " v,1 ", None, ""), ('only "quotes"', "t3", "\r\n", '"', 'a\\"b')]
    assert [tuple(r)[5:] for r in rows[1:]] == [("deployments_20260302.csv", None, None)] * 2
    assert (rows[0].problem, rows[0].record) == ("long", "\\, x,t2,\\N,é,\t")


def test_short_and_long_records_are_stored_with_their_file(spark, scratch):
    write(scratch, "deployments_20260302.csv", f'{HEAD}\n"x,\n""y""",t1,v1,a\nr,t2,v2,a,b\n')
    write(scratch, "deployments_20260303.csv", f'{HEAD}\nr,t3,v3,a,b,"one, more",\n')
    got = take_in(spark, {"deployments": f"{scratch}/*.csv"}, f"{scratch}/misfits")["deployments"].orderBy("source_file", "problem")
    assert [tuple(r) for r in got.collect()] == [
        ("t2", "v2", "a", "b", "deployments_20260302.csv", None), (None,) * 4 + ("deployments_20260302.csv", "short"),
        (None,) * 4 + ("deployments_20260303.csv", "long")]
    folder = latest_run(spark, f"{scratch}/misfits")
    stored = [json.loads(line) for name in glob.glob(f"{folder}/*.json") for line in open(name, encoding="utf-8")]
    assert sorted(stored, key=lambda r: r["source_file"]) == [
        {"feed": "deployments", "source_file": "deployments_20260302.csv", "problem": "short", "record": '"x,\n""y""",t1,v1,a'},
        {"feed": "deployments", "source_file": "deployments_20260303.csv", "problem": "long", "record": 'r,t3,v3,a,b,"one, more",'}]
