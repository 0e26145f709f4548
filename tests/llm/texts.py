"""Made-up documents for tests: a few words at random, with rows that are odd on purpose."""

import random
import re

WORDS = ["a", "b", "c", "dd", "é", "THE"]
ODD = [(None, "a b c dd a b c dd a b a b"), (1000, None), (1001, ""), (1002, "a" * 300), (1003, "a" * 50 + " \n " + "a " * 100), (1004, " \t\n ")]


def random_documents(count=150, longest=60, seed=3):
    pick = random.Random(seed)
    return [(i, " ".join(pick.choice(WORDS) for _ in range(pick.randint(0, longest)))) for i in range(count)] + ODD


def table(spark, rows, **columns):
    """The rows as a table in several partitions, with further columns whose names the operators use themselves."""
    extra = {"id": 7, "doc": 8, "spans": "x", "copy": 9, "place": 10, "kept": True, "family": 1, **columns}
    names = ", ".join(f"{name} {'string' if isinstance(value, str) else 'boolean' if value is True else 'long'}" for name, value in extra.items())
    return spark.createDataFrame([(*row, *extra.values()) for row in rows], f"doc_id long, text string, {names}").repartition(3)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
