"""Randomised round trips for the decoding helpers against Python's codecs.

All inputs are generated (made up) for the test, including deliberately
broken encodings."""

import base64
import random

from linkscope.functions import base64_text, url_decode_strict
from tests.test_brute_force import url_decode


def _bytes(rnd):
    n = rnd.randrange(0, 12)
    if rnd.random() < 0.5:
        return "".join(rnd.choice("aZ9 é€😀/?=&") for _ in range(n)).encode("utf-8")
    return bytes(rnd.randrange(256) for _ in range(n))


def _decoded(raw):
    try:
        return raw.decode("utf-8")
    except UnicodeDecodeError:
        return None


def test_base64_text_round_trip(spark):
    rnd = random.Random(17)
    cases = []
    for _ in range(400):
        raw = _bytes(rnd)
        enc = base64.urlsafe_b64encode(raw) if rnd.random() < 0.5 else base64.b64encode(raw)
        text = enc.decode("ascii")
        if rnd.random() < 0.5:
            text = text.rstrip("=")
        if rnd.random() < 0.3:
            pos = rnd.randrange(len(text) + 1)
            text = text[:pos] + rnd.choice("!\t =.") + text[pos:]
        cases.append((text, _decoded(raw)))
    df = spark.createDataFrame([(t,) for t, _ in cases], "v string")
    got = [r[0] for r in df.select(base64_text("v")).collect()]
    assert got == [want for _, want in cases]


def test_url_decode_matches_strict_python(spark):
    rnd = random.Random(23)
    alphabet = ["a", "+", " ", "é", "%", "%2", "%41", "%C3%A9", "%C3", "%E2%82%AC", "%zz", "%ff", "%F0%9F%98%80",
                "%ED%A0%80", "%EF%BF%BD", "�"]
    cases = ["".join(rnd.choice(alphabet) for _ in range(rnd.randrange(0, 6))) for _ in range(500)]
    df = spark.createDataFrame([(c,) for c in cases], "v string")
    got = [r[0] for r in df.select(url_decode_strict("v")).collect()]
    assert got == [url_decode(c) for c in cases]
