"""Secret spans.  All credentials here are made up for the tests."""

import re

from keyfold.llm.secrets import find_secrets

#: A made-up access key and made-up random strings.
ACCESS = "AKIA" + "Q7ZX" * 4
RANDOM = "zQ8rT2vXk9LmW4pYb7NcJ5hG"
DIGEST = "9E107D9D372BB6826BD81D3542A419D6"


def spans(spark, *texts):
    docs = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, secrets int")
    rows = find_secrets(docs).collect()
    return [[(s.kind, t[s.start : s.end]) for s in r.secrets] if (t := r.text) else r.secrets for r in rows]


def test_each_kind_and_what_is_none(spark):
    found = spans(
        spark,
        f"é🙂 my PassWord = 'abc123' and {ACCESS}, {'0a' * 12}",
        "secret=token:abcdefg token: short api-key=abcdefgh AKIASHORT",
        f"key {RANDOM} digest {DIGEST} id 123e4567-E89B-12D3-a456-426614174000",
        "internationalization_of_words and-some-more-plain-words 12345678901234567890123",
        None,
        "",
        "token=" + "a1" * 50_000,
    )
    assert found[0] == [("assign", "PassWord = 'abc123"), ("access", ACCESS), ("hex", "0a" * 12)]
    assert found[1] == []
    assert found[2] == [("random", RANDOM)]
    assert found[3] == [] and found[4] == [] and found[5] == []
    assert [k for k, _ in found[6]] == ["assign", "hex"]


def test_random_strings_joined_to_other_text(spark):
    slashed = "wJ4lrXUtnF/K7MDvNG+bPxRf1CYz8Qk3LmT2pW=="
    identifier = "123E4567-E89B-12D3-A456-426614174000"
    found = spans(
        spark,
        f"client_authorization_value_for_the_production_account={RANDOM}",
        f"/account/password/reset/confirm/{RANDOM}/continue-with-the-next-step",
        f"storage_connection_credential_for_the_production_account={slashed}",
        f"/user/{'0a' * 12}/{RANDOM}",
        f"{RANDOM}/{ACCESS}",
        f"/session/{RANDOM}/token={'abc' * 3}",
        f"/account/history/download/{DIGEST}/revision/{identifier}/2024-01-02/123456789012345678901",
        f"/user/{'0a' * 12}/{identifier}/{DIGEST}",
    )
    assert found[:3] == [[("random", RANDOM)], [("random", RANDOM)], [("random", slashed)]]
    assert found[3] == [("hex", "0a" * 12), ("random", RANDOM)]
    assert found[4] == [("random", f"{RANDOM}/"), ("access", ACCESS)]  # a sign behind may be its own
    assert found[5] == [("random", f"{RANDOM}/"), ("assign", "token=abcabcabc")]
    assert found[6] == [] and found[7] == [("hex", "0a" * 12)]


def test_patterns_match_a_plain_search(spark):
    """The quick search inside long runs finds what searching the whole text finds."""
    import random

    pick = random.Random(4)
    parts = ["token", "secret:", "=", '"', " ", "AKIA", "ABCDEF0123456789", "abcdef", "0123456789ab", "-", "K", "ſecret=abcdefg", "/", "apikey", ".", "é"]
    texts = ["".join(pick.choices(parts, k=25)) for _ in range(400)]
    assign = re.compile(r"""([Pp]assword|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    for text, found in zip(texts, spans(spark, *texts)):
        want = [(m.start(), 0, "assign", m[0]) for m in assign.finditer(text) if len(m[2]) >= 6]
        want += [(m.start(), 1, "access", m[0]) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        want += [(m.start(), 2, "hex", m[0]) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert [s for s in found if s[0] != "random"] == [w[2:] for w in sorted(want)]
