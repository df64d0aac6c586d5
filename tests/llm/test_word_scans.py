"""Licence templates and periodic runs against plain searches."""

import random
import re

import pytest

from storefeed.llm.license_notices import TEMPLATES, Automaton, find_licenses
from storefeed.llm.periodic_runs import find_runs, kept_words, periodic_runs


def found(markup: str, text: str) -> list[tuple[int, int]]:
    return [(start, end) for _, start, end in Automaton({"it": markup}).matches(text.encode())[1]]


def test_mandatory_words_must_stand_exactly():
    markup = 'Licensed under the Apache License, Version 2<<beginOptional>>.0<<endOptional>>'
    assert found(markup, "# licensed UNDER\n# the Apache-License version 2.0!") == [(0, 8)]
    assert found(markup, "Licensed under the Apache License version 2") == [(0, 7)]
    assert found(markup, "Licensed under the new Apache License version 2") == []
    assert found(markup, "Licensed under the Apache License, version") == []


def test_optional_regions_nest_and_replaceable_ones_vary():
    markup = 'a <<beginOptional>>b <<beginOptional>>c<<endOptional>><<endOptional>> <<var;match="d|e f">> g'
    for text in ("a d g", "a b d g", "a b c e f g"):
        assert found(markup, text) == [(0, len(text.split()))]
    for text in ("a c d g", "a e g", "a b c g"):
        assert found(markup, text) == []


def test_replaceable_regions_of_any_words():
    markup = 'copyright <<var;words="1-3">> all rights reserved'
    regex = re.compile(r"(?=(copyright( \w+){1,3} all rights reserved))")
    rng = random.Random(3)
    for _ in range(300):
        text = " ".join(rng.choice(["copyright", "all", "rights", "reserved", "acme", "all rights reserved"]) for _ in range(12))
        assert [s for s, _ in found(markup, text)] == [text[:m.start()].count(" ") for m in regex.finditer(text)
                                                       if m.start() == 0 or text[m.start() - 1] == " "]


@pytest.mark.parametrize("markup", ["a <<beginOptional>> b", '<<var;words="0-3">> a', "<<var>> a", "<<beginOptional>>a<<endOptional>>"])
def test_unusable_templates_are_refused(markup):
    with pytest.raises(ValueError):
        Automaton({"it": markup})


def test_a_phrase_is_found_at_every_place_of_a_long_text():
    text = "no  Ünder x " * 90_000 + "cc by cc by nc. CC-BY-NC " + "y" * 3_000_000 + " cc by nc"
    n, places = Automaton({"it": "cc by nc"}).matches(text.encode())
    line = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.translate({c: c + 32 for c in range(65, 91)}))
    assert n == len(line)
    assert [s for _, s, _ in places] == [k for k in range(n) if line[k:k + 3] == ["cc", "by", "nc"]]


def test_licenses_of_odd_rows(spark):
    rows = [(1, None, 0), (2, "", 0), (2, "", 0), (3, "Released under the MIT License.", 1), (None, "MIT", 2)]
    made = spark.createDataFrame(rows, "id int, text string, matches int")
    result = {(r.id, r.n_words, len(r.matches), r.license_share) for r in find_licenses(made).collect()}
    assert result == {(1, 0, 0, 0.0), (2, 0, 0, 0.0), (3, 5, 1, 1.0), (None, 1, 0, 0.0)}
    assert find_licenses(made).count() == 5
    assert find_licenses(made.limit(0)).count() == 0


def test_every_template_accepts_its_own_fullest_wording():
    automaton = Automaton(TEMPLATES)
    for name, markup in TEMPLATES.items():
        wording = re.sub(r'<<var;match="([^"|]*)[^"]*">>', r"\1", markup)
        wording = re.sub(r"<<\w+>>", "", wording)
        assert name in {automaton.names[k] for k, _, _ in automaton.matches(wording.encode())[1]}


def runs_by_comparing_all(words: list[bytes], times: int) -> list[tuple[int, int, int]]:
    n, runs = len(words), []
    for q in range(1, n // times + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            part = words[i:j + q]
            if len(part) >= max(6, times * q) and not any(part[d:] == part[:-d] for d in range(1, q)):
                runs.append((i, len(part), q))
            i = j + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("times", [3, 4])
def test_runs_equal_brute_force(times):
    rng = random.Random(times)
    for _ in range(2_000):
        letters, words = b"abcd"[:rng.randint(1, 4)], []
        while len(words) < rng.randrange(60):
            cycle = [bytes([rng.choice(letters)]) for _ in range(rng.randint(1, 7))]
            words += (cycle * 8)[:rng.randint(1, 7 * len(cycle))]
        runs = periodic_runs(words, times)
        expected = runs_by_comparing_all(words, times)
        assert list(map(tuple, runs.tolist())) == expected
        dropped = {i for start, length, q in expected for i in range(start + q, start + length)}
        assert kept_words(len(words), runs).tolist() == [i not in dropped for i in range(len(words))]


def test_very_repetitive_texts_stay_cheap():
    assert periodic_runs([b"-"] * 500_000).tolist() == [[0, 500_000, 1]]
    assert periodic_runs([b"a", b"b", b"b"] * 100_000).tolist()[-1] == [0, 300_000, 3]


def test_runs_of_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "so so so so so so \n it goes"), (3, "so so so so so so \n it goes"), (None, "x")]
    result = sorted((str(r.id), [tuple(x) for x in r.runs], r.collapsed) for r in
                    find_runs(spark.createDataFrame(rows, "id int, text string").selectExpr("*", "1 runs")).collect())
    assert result == [("1", [], ""), ("2", [], ""), ("3", [(0, 6, 1)], "so it goes"), ("3", [(0, 6, 1)], "so it goes"),
                      ("None", [], "x")]
