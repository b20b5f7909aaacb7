"""Skill tagging by compiled regex and by word-gram join: both equal the plain-Python whole-word rule."""

from __future__ import annotations

import pytest

from hirescope.operators.tagging import tag_skills
from tests import models
from tests.conftest import data_dir

# Made-up terms with symbol prefixes and suffixes, inner separators, symbols only and accents.
DICTIONARY = {"cpp": ["c++"], "dotnet": [".net", "asp.net"], "node": ["node.js"], "csharp": ["c#"],
              "plus": ["++", "+"], "aws": ["aws", "amazon web services"], "ci": ["ci", "continuous integration"],
              "python": ["python"], "sklearn": ["scikit-learn", "scikit learn"], "dots": ["..."], "a": ["a"],
              "dashed": ["-x-"], "zurich": ["zürich"]}

# Made-up description fragments around those terms, including edges of the text and odd characters.
TEXTS = ["c++ and .net", "c++x", "xc++", "asp.net core", "my.net", " .net", ".net", "node.js!", "nodexjs", "c# dev",
         "c#x", "a ++ b", "a++b", "++", "x+y", "Amazon  Web Services", "amazon web services.", "AMAZON WEB SERVICES",
         "ci/cd", "ciência", "python3", "_python", "python_", "PYTHON", "scikit-learn scikit learn", "...", "a...b",
         "a....", " -x- ", "a-x-b", "--x--", "ZÜRICH", "zürichsee", None, "", "   ", "a", "€a€", "x́ci", "ci²",
         "😀python😀", "line\nbreak c++\n", "tab\tnode.js\t"]


def _terms(spark, dictionary, name="t"):
    return spark.createDataFrame([(name, s, t) for s, ts in dictionary.items() for t in ts],
                                 "dictionary string, skill string, term string")


@pytest.mark.parametrize("method", ["compiled", "join"])
def test_methods_equal_model_on_odd_texts(spark, method):
    jobs = spark.createDataFrame(list(enumerate(TEXTS)), "id long, description string")
    got = {(r.job_id, r.skill) for r in tag_skills(jobs, _terms(spark, DICTIONARY), "t", method=method).collect()}
    want = {(i, s) for i, t in enumerate(TEXTS) for s in models.skills_named(t, DICTIONARY)}
    assert got == want


def test_large_dictionary(spark):
    """A dictionary of thousands of terms, many of symbols only, gives the same result."""
    big = dict(DICTIONARY)
    big.update({f"filler{i}": [f"filler term {i}"] for i in range(5000)})
    texts = TEXTS + ["needs filler term 17 and filler term 4999.", "filler term 5000x", "filler  term 3"]
    jobs = spark.createDataFrame(list(enumerate(texts)), "id long, description string")
    got = {(r.job_id, r.skill) for r in tag_skills(jobs, _terms(spark, big), "t").collect()}
    want = {(i, s) for i, t in enumerate(texts) for s in models.skills_named(t, DICTIONARY)}
    want |= {(len(TEXTS), "filler17"), (len(TEXTS), "filler4999")}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("dictionary", ["default", "extended"])
def test_methods_agree_on_tables(spark, scale, dictionary):
    tables = data_dir(scale)
    jobs = spark.read.parquet(f"{tables}/posting_jobs.parquet")
    terms = spark.read.parquet(f"{tables}/skill_terms.parquet")
    compiled = tag_skills(jobs, terms, dictionary, method="compiled")
    joined = tag_skills(jobs, terms, dictionary, method="join")
    assert compiled.exceptAll(joined).isEmpty() and joined.exceptAll(compiled).isEmpty()
    assert compiled.count() == compiled.select("job_id", "skill").distinct().count() > 0


def test_join_plan_generates_grams_once(spark):
    """The word arrays are projected once, so the gram lambda never re-reads the text."""
    tables = data_dir("sf0.001")
    jobs = spark.read.parquet(f"{tables}/posting_jobs.parquet")
    plan = tag_skills(jobs, spark.read.parquet(f"{tables}/skill_terms.parquet"), method="join") \
        ._jdf.queryExecution().executedPlan().toString()
    generate = [line for line in plan.splitlines() if "Generate explode" in line]
    assert generate and all("regexp_extract_all" not in line for line in generate)
