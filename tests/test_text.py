"""Text expressions against Python's own Unicode functions."""

import random
import unicodedata

from geomart.functions.text import digits_value, maybe_not_nfc, trim_ws, with_compared_name

POOL = ("abcXYZ ção éụ̧̈́̃̈̂ÅΩÅΩ가각"
        "  \ẗ́क़豈\U0001d15e\U0001d165 ¿Ã§")


def _strings(n=400, seed=7):
    rng = random.Random(seed)
    out = ["", " ", "São", unicodedata.normalize("NFD", "São João"), "Å", "가"]
    for _ in range(n):
        out.append("".join(rng.choice(POOL) for _ in range(rng.randint(1, 8))))
    return out


def test_nfc_precheck_flags_every_text_nfc_would_change(spark):
    texts = _strings()
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    flags = {r.s: r.f for r in df.select("s", maybe_not_nfc(df.s).alias("f")).collect()}
    for t in texts:
        if unicodedata.normalize("NFC", t) != t:
            assert flags[t], repr(t)


def test_compared_name_matches_python(spark):
    texts = _strings()
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(len(texts), None)], "i int, s string")
    got = {r.i: r.c for r in with_compared_name(df, "s", "c", lower=True).collect()}
    for i, t in enumerate(texts):
        assert got[i] == unicodedata.normalize("NFC", t.strip()).lower(), repr(t)
    assert got[len(texts)] is None


def test_trim_and_digit_cells(spark):
    df = spark.createDataFrame([(" 12 ",), (" 7 ",), ("...",), ("-",), ("1.5",), ("",), (None,)], "s string")
    rows = df.select(trim_ws(df.s).alias("t"), digits_value(df.s).alias("v")).collect()
    assert [(r.t, r.v) for r in rows] == [("12", 12), ("7", 7), ("...", None), ("-", None), ("1.5", None),
                                         ("", None), (None, None)]


def test_every_character_nfc_can_change_lies_in_the_precheck_range():
    import sys
    for cp in range(0x300):
        ch = chr(cp)
        assert not unicodedata.combining(ch) and unicodedata.normalize("NFC", ch) == ch
    # No composition pair has a second character below U+0300.
    for cp in range(sys.maxunicode + 1):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        d = unicodedata.decomposition(chr(cp))
        if d and not d.startswith("<") and len(d.split()) == 2:
            assert int(d.split()[1], 16) >= 0x300
