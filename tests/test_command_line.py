"""The command line runs the text-in, text-out jobs end to end on text files the test writes.

Friend lists and profiles here are made up for the test.
"""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException

from friendgraph.__main__ import main

FRIENDS = "0\t1,2,3,4\n1\t0,2,3\n2\t0,1,3\n3\t0,1,2\n4\t0,10\n10\t4\n7\t\n"
PROFILES = (
    "0,Ann,x,x,x,x,x,x,x,1/15/1950\n1,Bob,x,x,x,x,x,x,x,2/29/1980\n2,Cy,x,x,x,x,x,x,x,3/1/1990\n"
    "3,Dev,x,x,x,x,x,x,x,12/31/1999\n4,Eve,x,x,x,x,x,x,x,2/28/1940\n7,Gus,x,x,x,x,x,x,x,6/1/1930\n"
    "10,Flo,x,x,x,x,x,x,x,7/4/2000\n"
)


@pytest.fixture()
def inputs(scratch):
    friends, profiles = os.path.join(scratch, "friends"), os.path.join(scratch, "profiles")
    os.makedirs(friends)
    os.makedirs(profiles)
    with open(os.path.join(friends, "part-0.txt"), "w") as fh:
        fh.write(FRIENDS)
    with open(os.path.join(profiles, "part-0.txt"), "w") as fh:
        fh.write(PROFILES)
    return friends, profiles


def lines_of(spark, folder):
    return [r.value for r in spark.read.text(folder).collect()]


def test_four_jobs_from_text(spark, scratch, inputs):
    friends, profiles = inputs

    def out(name):
        return os.path.join(scratch, name)

    main(["mutual-friends", friends, out("q1"), "--pair", "0,1", "--pair", "4,0", "--pair", "1,4"], spark)
    assert lines_of(spark, out("q1")) == ["0,1\t2,3", "0,4\t"]
    main(["top-pairs", friends, out("counts"), out("top")], spark)
    assert sorted(lines_of(spark, out("top"))) == ["0,1\t2", "0,2\t2", "0,3\t2", "1,2\t2", "1,3\t2", "2,3\t2"]
    main(["top-pairs-restart", out("counts"), out("top-again")], spark)
    assert sorted(lines_of(spark, out("top-again"))) == sorted(lines_of(spark, out("top")))
    main(["details", friends, profiles, "1", "0", out("q3")], spark)
    assert lines_of(spark, out("q3")) == ["0,1\t[Cy:3/1/1990,Dev:12/31/1999]"]
    main(["oldest-friend-age", friends, profiles, out("q4"), "--as-of", "2021-02-28"], spark)
    assert lines_of(spark, out("q4")) == ["0\t81", "1\t71", "10\t81", "2\t71", "3\t71", "4\t71"]
    with pytest.raises(PySparkException):
        main(["oldest-friend-age", friends, profiles, out("q4")], spark)
