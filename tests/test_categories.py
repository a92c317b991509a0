"""Tests for categorical column profiling."""

import unicodedata

import numpy as np
import pandas as pd

from tableloupe.operators import categories
from tests.support import INF, NAN, assert_rows, table


def test_profile_counts_rows_with_missing_target(spark):
    df = table(
        spark,
        "g string, y double",
        [("", 1), ("", 3), ("", INF), ("a", NAN), (None, 9)],
    )
    assert_rows(
        categories.category_profile(df, "y", ["g"]),
        [("g", "", 3, 60, 2, 2), ("g", "a", 1, 20, 0, None)],
    )


def test_category_strength(spark):
    rows = [
        ("a", 1, "p", None, 0.1),
        ("a", 1, "q", None, 0.1),
        ("b", 1, None, None, 3),
        ("b", 1, None, None, 3),
    ]
    df = table(spark, "all string, one long, flat string, none string, y double", rows)
    expected = [
        ("all", 4, 2, 1.0),
        ("one", 4, 1, 0.0),
        ("flat", 2, 2, None),
        ("none", 0, 0, None),
    ]
    assert_rows(categories.category_strength(df, "y", df.columns[:-1]), expected)


def test_spelling_variants_ignore_case_whitespace_and_unicode_form_but_not_accents(
    spark,
):
    decomposed = unicodedata.normalize("NFD", "Žel")
    labels = ["Žel"] * 3 + ["žel ", decomposed, "Zel", "y", "Y", "", None]
    variants = categories.find_spelling_variants(
        table(spark, "g string", zip(labels)), ["g"]
    )
    assert_rows(
        variants,
        [
            ("g", "žel ", 1, "Žel", 3),
            ("g", decomposed, 1, "Žel", 3),
            ("g", "y", 1, "Y", 1),
        ],
    )


def test_associations_match_full_contingency_table(spark, either_plan):
    rng = np.random.default_rng(2)
    base = rng.integers(0, 6, 300)
    pdf = pd.DataFrame(
        {
            "a": base,
            "coarse": base // 2,
            "flat": 1,
            "noisy": base + rng.integers(0, 4, 300),
        }
    )
    pdf = pdf.astype(float).mask(rng.random(pdf.shape) < 0.1)

    def reference_cramers_v(x: str, y: str) -> tuple:
        observed = pd.crosstab(pdf[x], pdf[y]).to_numpy()
        n = observed.sum()
        min_dof = min(observed.shape) - 1
        expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / n
        return n, (
            np.sqrt(np.sum((observed - expected) ** 2 / expected) / n / min_dof)
            if min_dof
            else None
        )

    df = table(
        spark, ", ".join(f"{name} double" for name in pdf), pdf.to_numpy().tolist()
    )
    expected = [(x, y, *reference_cramers_v(x, y)) for x in pdf for y in pdf if x < y]
    assert_rows(categories.category_associations(df, df.columns), expected)
