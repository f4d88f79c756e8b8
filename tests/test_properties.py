from __future__ import annotations

import fnmatch
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from support import corpus_lines, rows
from tessera.functions.text import glob_to_regex
from tessera.operators import text as ops
from tessera.sources import corpus as src

# Text made of separators, odd spaces and ordinary characters (made up for the test).
ALPHABET = st.sampled_from(list("ab@=|. e\u00a0\u3000\u000b\ufeff\u0301\t\r\x0c\U0001f600"))
LINES = st.lists(st.text(ALPHABET, max_size=12), min_size=1, max_size=6)
SETTINGS = settings(max_examples=25, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(lines=LINES)
def test_tokens_match_a_plain_split(spark, lines):
    got = sorted(t for (t,) in rows(ops.tokens(src.readable_lines(
        corpus_lines(spark, {"/c/d.txt": lines}))), "term"))
    want = sorted(t for line in lines for t in re.findall(r"[^ \t\n\r\f]+", line))
    assert got == want


TERMS = st.text(st.sampled_from(list("xy@=| 　é\r")), min_size=1, max_size=8)


NAMES = st.text(st.sampled_from(list("ab.xtTX_")), min_size=1, max_size=8)


@settings(max_examples=200, deadline=None)
@given(name=NAMES, glob=st.sampled_from(["*.txt", "a*", "?.t*", "*", "[ab]*.x", "*.{txt,md}"]))
def test_glob_translation_matches_fnmatch(name, glob):
    want = (fnmatch.fnmatchcase(name, "*.txt") or fnmatch.fnmatchcase(name, "*.md")) \
        if glob == "*.{txt,md}" else fnmatch.fnmatchcase(name, glob)
    assert bool(re.match(glob_to_regex(glob), name)) == want
