"""Batch validation rules, and the aggregation of their violations into validation results.

A *violation* is a row ``(batch_id, experiment_id, rule, offender, n_rows)``. ``rule`` is the number
of a ``Rule``, ``offender`` the offending value to show to the sender, and ``experiment_id`` the
experiment or file in which it was found, if any.
"""

from enum import IntEnum, auto

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchgate.operators.joins import with_group_aggregates

ACCEPTED = "accepted"


class Rule(IntEnum):
    """Validation rules in priority order. A batch's first failed rule is its rejection reason."""

    BAD_LAYOUT = auto()
    BAD_MANIFEST_FILE = auto()
    BAD_DATE = auto()
    MISSING_REQUIRED = auto()
    DUPLICATE_ID = auto()
    SEMICOLON_IN_ID = auto()
    ALREADY_STORED = auto()
    AMBIGUOUS_ID = auto()
    BAD_RESULTS_FILE = auto()
    BAD_NUMBER = auto()
    ORPHAN_FILE = auto()
    NO_RESULTS = auto()
    NO_USABLE_ROWS = auto()
    DUPLICATE_PAIR = auto()
    UNKNOWN_GENE = auto()

    @property
    def label(self) -> str:
        """The rule name used in reports, such as 'bad_date'."""
        return self.name.lower()


# These three apply only to file-based batches. Reports number the others from 1 to 12.
FILE_RULES = (Rule.BAD_LAYOUT, Rule.BAD_MANIFEST_FILE, Rule.BAD_RESULTS_FILE)


def rule_name(rule_col: str, if_null: str | None = None) -> Column:
    """Map the rule number in ``rule_col`` to its label."""
    labels = tuple(member.label for member in Rule)
    return F.coalesce(
        F.expr(f"try_element_at(array{labels}, {rule_col})"), F.lit(if_null)
    )


def _rule_position(rule_col: str) -> Column:
    numbered_rules = tuple(member.value for member in Rule if member not in FILE_RULES)
    return F.expr(f"int(array_position(array{numbered_rules}, {rule_col}))")


def make_violation(rule: Rule, value: Column, n_rows: Column | int = 1) -> Column:
    """Build a violation struct for ``find_violations`` from a rule and the offending value."""
    return F.struct(
        F.lit(rule.value).alias("rule"),
        value.alias("offender"),
        F.lit(n_rows).cast("bigint").alias("n_rows"),
    )


def find_violations(df: DataFrame, *checks: Column) -> DataFrame:
    """Run several checks in one pass. Each yields a ``make_violation`` struct, or null if the row passes."""
    check_results = df.select("batch_id", "experiment_id", F.inline(F.array(*checks)))
    return check_results.filter(F.isnotnull("rule"))


def count_violations(violations: DataFrame) -> DataFrame:
    """Count the affected rows per batch, rule and offending value."""
    return violations.groupBy("batch_id", "rule", "offender").agg(
        F.sum("n_rows").alias("n_rows")
    )


def build_violation_report(violations: DataFrame) -> DataFrame:
    """Format ``count_violations`` as a report, with each rule's position and name."""
    return count_violations(violations).select(
        "batch_id",
        _rule_position("rule").alias("position"),
        rule_name("rule").alias("rule"),
        "offender",
        "n_rows",
    )


def get_first_failed_rule(violations: DataFrame, *keys: str) -> DataFrame:
    """Return the first failed ``rule`` for each batch, or each group of ``keys``, that has violations."""
    return violations.groupBy(*keys or ["batch_id"]).agg(F.min("rule").alias("rule"))


def get_validation_results(batches: DataFrame, violations: DataFrame) -> DataFrame:
    """Return whether each batch is accepted and, if not, its first failed rule and offending values.

    The rule's offending values are concatenated. Use ``build_violation_report`` to get them as rows.
    """
    violation_counts = with_group_aggregates(
        count_violations(violations),
        ["batch_id"],
        first_rule=F.min("rule"),
        n_rules_broken=F.bit_count(F.bit_or(F.expr("shiftleft(1, rule)"))),
    )
    rejected = (
        violation_counts.filter(F.col("rule") == F.col("first_rule"))
        .groupBy("batch_id", "rule", "n_rules_broken")
        .agg(
            F.count("*").alias("n_offenders"),
            F.expr("listagg(offender, ', ') WITHIN GROUP (ORDER BY offender)").alias(
                "offenders"
            ),
        )
    )
    return batches.join(rejected, "batch_id", "left").select(
        "batch_id",
        F.isnull("rule").alias("accepted"),
        F.zeroifnull("n_rules_broken").alias("n_rules_broken"),
        _rule_position("rule").alias("position"),
        rule_name("rule").alias("rule"),
        F.zeroifnull("n_offenders").alias("n_offenders"),
        "offenders",
    )
