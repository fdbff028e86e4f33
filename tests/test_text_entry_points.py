"""Jobs that run on text files, by command line.  All logs, numbers and requests are made up for the tests."""

import base64

import pytest

from linkscope import cli
from tests.test_exports import text_of

SEED, NEAR, FAR = "13900000001", "13900000002", "13900000003"
SHARED = [f"1390000001{i}" for i in range(4)]


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Write the named files, run a command on them and return its output folder."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def command(name, files, **options):
        for path, text in files.items():
            (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / path).write_text(text, encoding="utf-8")
        args = [x for option, path in options.items() for x in (f"--{option}", str(tmp_path / path))]
        cli.main([name, *args, "--output", str(tmp_path / "out")])
        return str(tmp_path / "out")

    return command


def test_similar_subscribers_with_settings(run):
    def both(pairs):
        return "".join(f"{a}\t{b}\t1\n{b}\t{a}\t1\n" for a, b in pairs)

    files = {
        "history/e.txt": both([(who, x) for x in SHARED for who in (SEED, NEAR, FAR)]),
        "recent/e.txt": both([(NEAR, x) for x in SHARED] + [(FAR, x) for x in SHARED[:3]]),
        "requests.txt": f'{{"case": "c1", "phone": "{FAR}"}}\nno request\n{{"case": "c1", "phone": "{SEED}"}}\n',
        "weights.txt": "1.0\n" * 10, "one.txt": "caseField=case\nphoneField=phone\ntop=1\n",
        "two.txt": "caseField=case\nphoneField=phone\ntop=2\n"}
    inputs = {"history": "history", "recent": "recent", "requests": "requests.txt", "weights": "weights.txt"}
    assert text_of(run("similar", files, **inputs, settings="one.txt")) == f"c131\t{NEAR}\n"
    assert sorted(text_of(run("similar", files, **inputs, settings="two.txt")).splitlines()) == [f"c131\t{NEAR}", f"c132\t{FAR}"]


def test_identifier_pairs_of_a_delimited_log(run):
    referer = base64.b64encode(b"http://r.example/?uin=77&x=AA-BB-CC-DD-EE-FF").decode()
    url = "http://h.example/?mac=AA:BB:CC:DD:EE:FF"
    log = "".join(f"{line}\n" for line in [
        f"{referer}|{url}|pics.other.example|{SEED}", f"{referer}|{url}|h.example|{SEED}", "short|line", f"||pics.other.example|{NEAR}"])
    settings = "subscriberIndex=3\nhostIndex=2\nurlIndex=1\nrefererIndex=0\ndelimiter=\\\\|\nhosts=other.example, more.example\nbase64Referers=true\n"
    out = run("traffic-pairs", {"log/a.txt": log, "s.txt": settings}, input="log", settings="s.txt")
    assert text_of(f"{out}/uin") == f"{SEED}\t77\t1\n"
    assert text_of(f"{out}/mac") == f"{SEED}\taabbccddeeff\t2\n"  # found in both fields, counted once per record
    assert text_of(f"{out}/device") == "" and text_of(f"{out}/short") == "short|line\n"
    # A later run leaves nothing of the one before.
    out = run("traffic-pairs", {"log/a.txt": f"||h.example|{SEED}\n"}, input="log", settings="s.txt")
    assert [text_of(f"{out}/{kind}") for kind in ("uin", "mac", "device", "short")] == [""] * 4


def test_first_stored_list_of_each_key(run):
    files = {"lists/202602/p.txt": f"{SEED}\t{NEAR}:2|\n{NEAR}\t{SEED}:2|\n", "lists/202601/p.txt": f"{SEED}\t{FAR}:1|\n",
             "keys.txt": f"{SEED}\n {NEAR} \n{FAR}\n"}
    assert text_of(run("find-lists", files, keys="keys.txt", snapshots="lists")) == f"{SEED}\t{FAR}:1|\n{NEAR}\t{SEED}:2|\n"


def test_settings_are_checked_first(run, tmp_path):
    with pytest.raises(ValueError, match="subscriberIndex"):
        run("traffic-pairs", {"log/a.txt": "x\n", "s.txt": "hostIndex=0\n"}, input="log", settings="s.txt")
    assert not (tmp_path / "out").exists()
