"""Which strings of a text the secret scan looks at.  All keys and passwords here are invented."""

from factorgrid.llm.secret_findings import find_candidates, scan_secrets


def candidates(spark, texts):
    rows = find_candidates(spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id int, text string, source string")).collect()
    assert all(texts[r.doc_id][r.position:].startswith(r.candidate) for r in rows)
    return [[r.candidate for r in sorted(rows, key=lambda r: r.finding) if r.doc_id == i] for i in range(len(texts))]


def test_values_of_secret_names_have_any_form(spark):
    wanted = {
        "password: hunter2024": ["hunter2024"],
        'a password = "Tr0ub4dor&3", b': ["Tr0ub4dor&3"],
        "token = 'abcdefghijklmnopqrstuvwx'": ["abcdefghijklmnopqrstuvwx"],
        "secret: 4821790355.": ["4821790355"],
        'passphrase="correct horse battery"': ["correct horse battery"],
        '{"credentials":{"password":"hunter2","user":"x"}}': ["hunter2"],
        "Server=a;Password=abc;Database=b": ["abc"],
        "Authorization: Bearer abc.def": ["abc.def"],
        'password = "" and token:': [],
        "Author: someone": [],
    }
    assert candidates(spark, list(wanted)) == list(wanted.values())


def test_names_are_no_part_of_keys(spark):
    key, padded = "ab12cd34ef56ab78cd90ef12", "QWxhZGRpbjpvcGVuIHNlc2FtZTEy=="
    wanted = {
        f"API_KEY={key}": [key],
        f"export MY_SERVICE_V2_KEY={key}\nX=1": [key],
        f"GET /v1/items?token={key}&user=b": [key],
        f"SESSION_ID_PART_01={key}": [key],
        "MY_SERVICE_V2_KEY = 'a b'": ["a b"],
        f"a '{padded}' b {padded}": [padded, padded],
        f"password={padded}": [padded],
        f"{key}: a name": [key],
        f"{key}\n=====": [key],
    }
    assert candidates(spark, list(wanted)) == list(wanted.values())


def test_one_key_has_one_digest(spark):
    # Invented findings to learn from.
    labelled = spark.createDataFrame([("0123456789abcdef0123", "token=", None, 1), ("0123456789abcdef0123", "commit ", None, 0)] * 3,
                                     "candidate string, before string, path string, secret int")
    texts = ["DEPLOY_TOKEN_2=ab12cd34ef56ab78cd90", 'token: "ab12cd34ef56ab78cd90"', "see ab12cd34ef56ab78cd90."]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id int, text string, source string")
    found = scan_secrets(docs, labelled).collect()
    assert len(found) == 3 and len({r.candidate_sha256 for r in found}) == 1


def test_words_behind_a_candidate_count(spark):
    # Invented findings that differ only in what follows them.
    value = "0123456789abcdef0123"
    labelled = spark.createDataFrame([(value, "see ", " (sha256)", None, 0), (value, "see ", " (api key)", None, 1)] * 20,
                                     "candidate string, before string, after string, path string, secret int")
    docs = spark.createDataFrame([(0, f"see {value} (sha256)", None), (1, f"see {value} (api key)", None)], "doc_id int, text string, source string")
    assert {r.doc_id: r.secret for r in scan_secrets(docs, labelled).collect()} == {0: False, 1: True}
