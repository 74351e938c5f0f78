import hashlib
import random
import re

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_TEXTS, documents
from tests.support.compare import values
from tillbook.llm import queries
from tillbook.llm.pii import detect_pii, redact_pii
from tillbook.llm.pii_examples import generate_synthetic_examples
from tillbook.llm.pii_model import build_margin_sql

# All addresses, numbers and credentials in this file are synthetic test data.
REDACTIONS = {
    "😀 mail ana.b@mail.example.com.": "😀 mail [EMAIL].",
    "from 10.0.0.255\ufeff, not 10.0.0.256": "from [IP]\ufeff, not 10.0.0.256",
    "pay 4111 1111 1111 1111 or +1 (017) 555-7713": "pay [CARD] or [PHONE]",
    "1.2.3.4@example.com!": "[EMAIL]!",
    "Ring (555) 010-4477 today": "Ring [LOCAL_PHONE] today",
    "My phone is 5550104477": "My phone is [LOCAL_PHONE]",
    "los 9807915762804491 en": "los [ACCOUNT] en",
    "SSN 078-05-1120": "SSN [NATIONAL_ID]",
    "She was born 1984-03-12.": "She was born [BIRTH_DATE].",
    'token = "9b0b3c6a43eb78aa99cbd7049c572391524f37a8"': 'token = "[SECRET]"',
    "ana [at] example [dot] org": "[MASKED_EMAIL]",
    "at 12 Baker Street now": "at [ADDRESS] now",
}
NON_PII_TEXTS = [
    "Your order 5550104477 has shipped",
    "Fixed in commit 9b0b3c6a43eb78aa99cbd7049c572391524f37a8",
    "The shop opened 1984-03-12 at 10:30:00",
    "In 1990-2005 it grew to 1.250.000 people",
    "Licensed under the Apache License, Version 2.0.",
]


def reference_pii_spans(text: str) -> list[str]:
    def extract_digits(match: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_valid_card(match: str) -> bool:
        luhn_sum = sum(
            sum(divmod(d * (1 + i % 2), 10))
            for i, d in enumerate(extract_digits(match)[::-1])
        )
        return 13 <= len(extract_digits(match)) <= 19 and luhn_sum % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_rule_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(17)
    parts = [
        *"..  --+@@(a_😀\n07",
        "25",
        "256",
        "0001",
        "4111",
        "1111",
        "1.2.",
        "b.c",
        "+44 20",
    ]
    texts = [
        "".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(4000)
    ] + EDGE_CASE_TEXTS
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = queries.personal_data(spark, str(tmp_path)).collect()
    for row in rows:
        expected = ",".join(reference_pii_spans(texts[row.doc_id] or ""))
        assert row.spans.startswith(expected), texts[row.doc_id]
        assert row.base_sha256 == hashlib.sha256(expected.encode()).hexdigest()
        assert row[1:5] == tuple(map(expected.count, ("email", "ip", "card", "phone")))
    assert len(rows) == len(texts) and all(
        sum(row[i] for row in rows) > 20 for i in range(1, 5)
    )


def test_redaction_depends_on_context(spark):
    cases = REDACTIONS | {text: text for text in NON_PII_TEXTS + EDGE_CASE_TEXTS}
    redacted_df = redact_pii(documents(spark, list(cases)))
    assert values(redacted_df, "doc_id", "text") == list(enumerate(cases.values()))


def test_accuracy_on_held_out_sentences(spark):
    held_out_df = generate_synthetic_examples(spark, 32).join(
        generate_synthetic_examples(spark), "text", "left_anti"
    )
    detected_df = detect_pii(held_out_df.withColumnRenamed("spans", "marked"))
    is_correct = F.expr("spans.start = marked.start and spans.end = marked.end").cast(
        "int"
    )
    assert detected_df.agg(F.avg(is_correct)).first()[0] > 0.95


def test_handles_long_adversarial_texts(spark):
    texts = [
        "1" * 300_000,
        "a." * 200_000 + "@",
        "a@b" + ".c" * 100_000,
        "é 1.2.3.4" * 20_000,
    ]
    assert values(redact_pii(documents(spark, texts)), "doc_id", "text") == list(
        enumerate([*texts[:2], "[EMAIL]", "é [IP]" * 20_000])
    )


def test_redacts_rows_independently_without_python_udfs_or_shuffle(spark):
    docs_df = documents(
        spark, ["a@b.c"] * 2, [None] * 2, spans=[1, 1], span=[2, 2], features=[3, 3]
    )
    redacted_df = redact_pii(docs_df)
    assert values(redacted_df.drop("spans")) == [(None, "[EMAIL]", 2, 3)] * 2
    assert values(redact_pii(docs_df.limit(0))) == []
    plan = redacted_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Exchange", plan)


def test_margin_sql_matches_model_raw_prediction(spark):
    df = spark.range(400, numPartitions=1).selectExpr(
        "array(sin(id) / 1e5, -id % 7, id * 1e9) as features",
        "double(hash(id) > 0) as label",
    )
    df = df.withColumn("vector", array_to_vector("features"))
    model = GBTClassifier(featuresCol="vector", maxIter=3, maxDepth=4).fit(df)
    error = vector_to_array("rawPrediction")[1] - F.expr(build_margin_sql(model))
    assert model.transform(df).agg(F.max(F.abs(error))).first()[0] < 1e-12
