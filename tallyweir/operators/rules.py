"""Rule-based categorization: the first rule that matches anywhere in a name key assigns the category."""

import dataclasses
import functools
import operator
import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_remove, col, get, lit, max_by, when

from tallyweir.functions.text import is_non_empty, name_key
from tallyweir.operators.frames import (
    collect_config_table,
    typed_literal,
    with_columns_once,
)

_LITERAL_ALTERNATION_PATTERN = re.compile(r"[\w |]+")


class Rule(NamedTuple):
    """A regular expression over name keys, and the name of the category it assigns."""

    priority: int
    pattern: str
    category: str

    def matches(self, key: Column) -> Column:
        """Return whether the pattern matches. Literal alternations use substring search, which is much faster."""
        if (
            _LITERAL_ALTERNATION_PATTERN.fullmatch(self.pattern)
            and self.pattern.count("|") < 32
        ):
            return functools.reduce(
                operator.or_, map(key.contains, self.pattern.split("|"))
            )
        return key.rlike(self.pattern)


# The built-in taxonomy of Indonesian payees. Bank fees come first, since they often name a merchant too.
BUILTIN_RULES = (
    Rule(1, "BIAYA TRANSAKSI BANK|BIAYA ADMINISTRASI|BIAYA TRANSFER", "Fees"),
    Rule(2, "BPJS KESEHATAN", "Insurance"),
    Rule(3, "SALARY|GAJI", "Salary"),
    Rule(4, "SAMSAT", "Taxes"),
    Rule(5, "MESJID|QURBAN|ZAKAT|MASJID", "Gifts & Donations"),
    Rule(6, "TRAVELOKA", "Travel"),
    Rule(7, "SEABANK|SAQU INDONESIA", "Cash Out"),
    Rule(8, "BANK RAKYAT INDONESIA", "Loan Payments"),
    Rule(9, "SHOPEE|TOKOPEDIA", "Shopping"),
    Rule(10, "SHOES AND CARE|RING SHOES CARE", "Shopping"),
    Rule(11, "MARUGAME", "Food & Drink"),
)


@dataclasses.dataclass(frozen=True)
class Rulebook:
    """Rules in evaluation order, with a mapping from their category names to ledger ids.

    A rulebook compiles to one ``CASE`` expression, so classifying needs neither a join nor a shuffle.
    """

    rules: Sequence[Rule] = BUILTIN_RULES
    category_ids: Mapping[str, str] = dataclasses.field(default_factory=dict)

    @classmethod
    def from_table(cls, category_rules: DataFrame) -> "Rulebook":
        """Load rules from a table, sorted by ascending priority."""
        rows = collect_config_table(
            category_rules.select(*Rule._fields), "category rules"
        )
        return cls(sorted(Rule(*row) for row in rows))

    def with_ids(self, categories: DataFrame) -> "Rulebook":
        """Resolve category ids from the last exact name match that has an id. Collects at most one row per rule."""
        matched = categories.filter(
            col("name").isin([rule.category for rule in self.rules])
            & is_non_empty("id")
        )
        ids = matched.groupBy("name").agg(max_by("id", "position"))
        return dataclasses.replace(self, category_ids=dict(ids.collect()))

    def classify(self, df: DataFrame, name: Column | str = "name") -> DataFrame:
        """Add ``name_key``, ``rule_priority``, ``rule_category`` and ``rule_category_id``, based on ``name``.

        The rule columns are null if no rule matches. The id is also null if the category is missing from the ledger.
        """
        key = col("name_key")
        first_match = when(key == "", lit(None).cast("int"))
        for rule_idx, rule in enumerate(self.rules):
            first_match = first_match.when(rule.matches(key), rule_idx)
        rule_lookup = typed_literal(
            [
                {
                    "priority": rule.priority,
                    "category": rule.category,
                    "id": self.category_ids.get(rule.category),
                }
                for rule in self.rules
            ],
            "array<struct<priority: bigint, category: string, id: string>>",
        )
        result = get(rule_lookup, "_rule")
        indexed_df = with_columns_once(
            with_columns_once(df, name_key=name_key(name)), _rule=first_match
        )
        return indexed_df.withColumns(
            {
                "rule_priority": result.priority,
                "rule_category": result.category,
                "rule_category_id": result.id,
            }
        ).drop("_rule")

    def unmatched(self, df: DataFrame) -> DataFrame:
        """Return the rows that no rule matches, with ``name_key`` added."""
        return (
            self.classify(df)
            .filter("rule_priority is null")
            .select(*df.columns, "name_key")
        )

    def all_matches(self, key: Column) -> Column:
        """Return the ascending zero-based indices of all rules that match a name key, or null for an empty key."""
        indices = [
            when(rule.matches(key), rule_idx).otherwise(-1)
            for rule_idx, rule in enumerate(self.rules)
        ]
        return when(key != "", array_remove(array(*indices).cast("array<int>"), -1))


def rule_outcome() -> Column:
    """Return a classified row's outcome: ``categorized``, ``missing_category`` or ``unclassified``."""
    return (
        when(col("rule_category").isNull(), "unclassified")
        .when(col("rule_category_id").isNull(), "missing_category")
        .otherwise("categorized")
    )
