"""Name key, accent folding and title case."""

from __future__ import annotations

import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st

from touchline.functions.text import ACCENTED, UNACCENTED, fold_accents, name_key, title_case


def _eval(spark, col_fn, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(col_fn("x")).collect()]


def test_key_merges_spellings(spark):
    # made-up player names that differ only in accents, case and padding
    assert _eval(spark, name_key, ["Inés Peña", "Ines Pena", "  inés peña  "]) == ["INES PENA"] * 3


def test_key_stroked_letters_and_null(spark):
    assert _eval(spark, name_key, ["Søren Ødal", "Łukasz Źarek", None]) == ["SOREN ODAL", "LUKASZ ZAREK", ""]
    assert _eval(spark, lambda c: name_key(c, blank_as_null=True), [None, "  ", "Zévaro"]) == [None, None, "ZEVARO"]


def test_key_keeps_different_names_apart(spark):
    a, b = _eval(spark, name_key, ["Tavo", "Tavo Reis"])
    assert a != b


def test_key_trims_spaces_only(spark):
    assert _eval(spark, name_key, ["\tana ", "ana  maría"]) == ["\tANA", "ANA  MARIA"]


def test_decomposed_marks_are_removed(spark):
    assert _eval(spark, name_key, ["Inés"]) == ["INES"]


def test_accent_table_is_one_to_one():
    assert len(ACCENTED) == len(UNACCENTED)
    assert len(set(ACCENTED)) == len(ACCENTED)
    assert all(" WITH " not in unicodedata.name(c).replace(" WITH SMALL LETTER", "") for c in UNACCENTED)


def test_every_marked_latin_letter_has_its_base():
    bases = dict(zip(ACCENTED, UNACCENTED, strict=True))
    for cp in [*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)]:
        name, first = unicodedata.name(chr(cp), ""), unicodedata.normalize("NFD", chr(cp))[0]
        latin = name.startswith(("LATIN SMALL", "LATIN CAPITAL")) and "LAMBDA" not in name
        if latin and " WITH " in name.replace(" WITH SMALL LETTER", ""):
            assert bases[chr(cp)] not in bases, name  # applying the map again changes nothing
            if first.isascii():
                assert bases[chr(cp)] == first
    assert "".join(bases[c] for c in "ǿǾƶƗȺǥǽøŁđ") == "oOzIAgæoLd"
    for ch in "ÁÉËÍÑÖØÚáéëíñöøúüŁł":
        assert ch in ACCENTED


def test_fold_keeps_case(spark):
    assert _eval(spark, fold_accents, ["Ösland", "ØRN"]) == ["Osland", "ORN"]


latin = st.text(alphabet=st.sampled_from(list("aAbBzZ áÉñØøłŁüÜ-'")), max_size=12)


@settings(max_examples=25, deadline=None)
@given(st.lists(latin, min_size=1, max_size=8))
def test_key_is_idempotent(spark, values):
    once = _eval(spark, name_key, values)
    twice = _eval(spark, name_key, once)
    assert once == twice


def test_title_case_words_after_any_separator(spark):
    got = _eval(spark, title_case, ["Own goal", "OWN GOAL", "free-kick", "free kick", "1st half", None, "ñandú-éx"])
    assert got == ["Own Goal", "Own Goal", "Free-Kick", "Free Kick", "1st Half", None, "Ñandú-Éx"]


def test_title_case_is_idempotent(spark):
    once = _eval(spark, title_case, ["regular", "HEADER", "o'neil-smith jr"])
    assert _eval(spark, title_case, once) == once
