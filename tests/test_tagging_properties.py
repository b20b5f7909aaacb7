"""Property test: both tagging methods equal the whole-word rule on random texts and dictionaries."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from hirescope.operators.tagging import tag_skills
from tests import models

# Word characters (including an accented letter, a digit, a superscript digit and underscore),
# separators and symbols; texts and terms are drawn from the same characters so they collide often.
ALPHABET = "abCÉé1²_ -.+#/\n"
texts = st.lists(st.text(alphabet=ALPHABET, max_size=24), min_size=1, max_size=30)
terms = st.lists(st.text(alphabet=ALPHABET, min_size=1, max_size=6), min_size=1, max_size=12)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(texts=texts, terms=terms)
def test_methods_equal_whole_word_rule(spark, texts, terms):
    dictionary: dict[str, list[str]] = {}
    for i, term in enumerate(terms):
        dictionary.setdefault(f"s{i % 4}", []).append(term)
    rows = [("t", skill, term) for skill, ts in dictionary.items() for term in ts]
    skill_terms = spark.createDataFrame(rows, "dictionary string, skill string, term string")
    jobs = spark.createDataFrame(list(enumerate(texts)), "id long, description string")
    lowered = {skill: sorted({t.lower() for t in ts if t}) for skill, ts in dictionary.items()}
    want = {(i, s) for i, t in enumerate(texts) for s in models.skills_named(t, lowered)}
    for method in ("compiled", "join"):
        got = {(r.job_id, r.skill) for r in tag_skills(jobs, skill_terms, "t", method=method).collect()}
        assert got == want, method
