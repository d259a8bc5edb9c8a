"""Warehouse table definitions and constraints.

The fact table references the account dimension in two roles, sender and receiver, and each account
references an account type. Complaints have no join key in common with the fact table.
"""

from __future__ import annotations

from tillstone.operators.constraints import Constraints

FACT = "fact_transactions"
TYPES = "dim_transaction_type"
ACCOUNT_TYPES = "dim_account_type"
ACCOUNTS = "dim_account"
TIME = "dim_time"
COMPLAINTS = "complaints"

REJECTED_PAYMENTS = "rejected_payments"
REJECTED_COMPLAINTS = "rejected_complaints"
COMPLAINT_OUTCOMES = "complaint_outcomes"
RECONCILIATION = "load_reconciliation"

# Account type ids and names, and the account name prefix that identifies a merchant.
CUSTOMER, MERCHANT = 1, 2
ACCOUNT_TYPE_NAMES = {CUSTOMER: "Customer", MERCHANT: "Merchant"}
MERCHANT_PREFIX = "M"

FACT_KEYS = ("transaction_type_id", "step", "sender_account_id", "receiver_account_id")
FACT_MEASURES = (
    "amount",
    "log_amount",
    "balance_drain",
    "is_fraud",
    "is_flagged_fraud",
    "old_balance_sender",
    "new_balance_sender",
    "old_balance_receiver",
    "new_balance_receiver",
)

CONSTRAINTS = {
    FACT: Constraints(
        primary_key="transaction_id",
        not_null=("step", "sender_account_id", "receiver_account_id", "amount"),
        foreign_keys={
            "transaction_type_id": (TYPES, "transaction_type_id"),
            "step": (TIME, "step"),
            "sender_account_id": (ACCOUNTS, "account_id"),
            "receiver_account_id": (ACCOUNTS, "account_id"),
        },
    ),
    TYPES: Constraints(primary_key="transaction_type_id"),
    ACCOUNT_TYPES: Constraints(primary_key="account_type_id", not_null=("type_name",)),
    ACCOUNTS: Constraints(
        primary_key="account_id",
        foreign_keys={"account_type_id": (ACCOUNT_TYPES, "account_type_id")},
    ),
    TIME: Constraints(primary_key="step"),
    COMPLAINTS: Constraints(
        primary_key="complaint_id",
        not_null=("product", "issue", "company", "resolution"),
    ),
}

# Maps each warehouse table to the data folder table that holds the output of previous loads.
STORED_NAMES = {
    FACT: "stored_facts",
    TYPES: "stored_types",
    ACCOUNTS: "stored_accounts",
    TIME: "stored_steps",
    COMPLAINTS: "stored_complaints",
}


def get_constraints(*tables: str) -> dict[str, Constraints]:
    return {name: CONSTRAINTS[name] for name in tables}
