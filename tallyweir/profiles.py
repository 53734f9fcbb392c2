"""Bank profiles: everything that differs between the statements of two banks."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, try_element_at

from tallyweir.functions.dates import ISO_FORMAT
from tallyweir.operators.frames import typed_literal

RECORDS_LAYOUT = "records"
MAPPED_LAYOUT = "mapped"
CUSTOM_LAYOUT = "custom"


@dataclass(frozen=True)
class BankProfile:
    """How to read one bank's statements. There are three layouts.

    ``records``: a preamble, a header holding at least two ``header_keywords``, then ``rows_per_record``
    rows per transaction, whose cells stand under the labels. A bank that prints one signed amount has an
    ``amount_label``, and a ``decimal_mark`` if a number like ``1.000`` may be a fraction.

    ``mapped``: labels in the first row, which ``column_mapping`` renames to those of the standard header,
    then one row per transaction.

    ``custom``: ``transform`` receives the bank's sheet rows (``source_file``, ``row_idx``, ``cells``,
    ``kinds``) and returns ``source_file``, ``row_idx`` and any of the eight standard columns.

    In every layout, dates are read in ``date_format`` or as ``yyyy-MM-dd``.
    """

    bank: str
    layout: str = RECORDS_LAYOUT
    password: str | None = field(default=None, repr=False)
    header_keywords: Sequence[str] = ()
    date_label: str | None = None
    name_label: str | None = None
    incoming_label: str | None = None
    outgoing_label: str | None = None
    balance_label: str | None = None
    rows_per_record: int = 1
    date_format: str = ISO_FORMAT
    currency: str = ""
    account_label: str = ""
    column_mapping: Mapping[str, str] = field(default_factory=dict)
    transform: Callable[[DataFrame], DataFrame] | None = None
    amount_label: str | None = None
    decimal_mark: str | None = None

    def __post_init__(self) -> None:
        if self.rows_per_record < 1:
            raise ValueError(f"bank {self.bank!r}: rows_per_record must be at least 1")
        if (self.layout == CUSTOM_LAYOUT) != (self.transform is not None):
            raise ValueError(
                f"bank {self.bank!r}: a transform and the layout {CUSTOM_LAYOUT!r} go together"
            )

    def with_password(self, password: str | None) -> "BankProfile":
        """The profile with another password, or as it is for ``None``."""
        return self if password is None else replace(self, password=password)

    @classmethod
    def from_record(cls, record: Mapping) -> "BankProfile":
        """Build a profile from a ``bank_profiles`` row. Nulls take the defaults; a label's first mapping counts."""
        values = {name: value for name, value in record.items() if value is not None}
        pairs = [
            pair
            for pair in values.pop("column_mapping", ())
            if pair and pair["source"] is not None
        ]
        return cls(
            **values,
            column_mapping={pair["source"]: pair["target"] for pair in reversed(pairs)},
        )


# The layout assumed when no profile is given: English labels, rupiah, and a detail row under each transaction.
DEFAULT_PROFILE = BankProfile(
    bank="default",
    header_keywords=(
        "No",
        "Date",
        "Remarks",
        "Incoming Transactions (IDR)",
        "Outgoing Transactions (IDR)",
        "Balance (IDR)",
    ),
    date_label="Date",
    name_label="Remarks",
    incoming_label="Incoming Transactions (IDR)",
    outgoing_label="Outgoing Transactions (IDR)",
    balance_label="Balance (IDR)",
    rows_per_record=2,
    date_format="d MMM yyyy",
    currency="IDR",
)

# The settings that may appear in a query plan, with their types. The password is not among them.
_SETTING_TYPES = {
    "layout": "string",
    "header_keywords": "array<string>",
    "date_label": "string",
    "name_label": "string",
    "incoming_label": "string",
    "outgoing_label": "string",
    "balance_label": "string",
    "amount_label": "string",
    "decimal_mark": "string",
    "rows_per_record": "int",
    "date_format": "string",
    "currency": "string",
    "account_label": "string",
    "column_mapping": "map<string,string>",
}


def bank_setting(profiles: Iterable[BankProfile], name: str) -> Column:
    """One setting of the profile of the row's ``bank``, looked up in a constant map instead of by a join."""
    by_bank = {profile.bank: getattr(profile, name) for profile in profiles}
    return try_element_at(
        typed_literal(by_bank, f"map<string,{_SETTING_TYPES[name]}>"), col("bank")
    )


def has_profile(profiles: Iterable[BankProfile]) -> Column:
    """Whether one of the profiles is that of the row's ``bank``."""
    return col("bank").isin([profile.bank for profile in profiles])


def filter_by_layout(profiles: Iterable[BankProfile], layout: str) -> list[BankProfile]:
    """The profiles of one layout."""
    return [profile for profile in profiles if profile.layout == layout]
