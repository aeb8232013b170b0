"""Order line validation rules used by the built-in data quality reports."""

from __future__ import annotations

from marginscope.quality import rules
from marginscope.quality.rules import RuleSet

# Some of these rules reference missing columns or cannot be evaluated. They are reported as
# failed or skipped, which exposes drift between the rule set and the table schema.
ORDER_LINE_RULES: RuleSet = {
    rules.REQUIRED_SCORE: 50,
    rules.COLUMN_EXISTENCE: [
        "ledger_id",
        "invoice_date",
        "net_revenue",
        "Net_Revenue",
        "ship_date",
    ],
    rules.TYPES: {
        "ledger_id": "BIGINT",
        "is_return": "INTEGER",
        "net_revenue": "DECIMAL",
        "cogs": "DOUBLE",
        "invoice_date": "DATE",
        "commodity_code": "STRING",
        "ship_date": "DATE",
    },
    rules.NULLS: {
        "ledger_id": 0,
        "bill_to_customer_id": 0,
        "commodity_code": 5,
        "invoice_date": 0,
        "net_revenue": 5,
        "cost_to_serve": 5,
        "outside_sales_id": 5,
        "ship_date": 0,
        "cogs": "low",
    },
    rules.MINIMUM: {
        "order_line": 1,
        "actual_pricing": 0.01,
        "system_pricing": 0,
        "pricing_pct": -20,
        "commodity_code": 0,
    },
    rules.MAXIMUM: {
        "tier_2_cost": 0,
        "cost_to_serve": 0,
        "net_revenue": 100_000,
        "is_return": 1,
        "ship_weight": 500,
    },
    rules.ALLOWED_VALUES: {
        "is_return": [0, 1],
        "is_price_override": [0, 1],
        "order_channel": ["Counter", "Phone", "Web", "EDI", "Field Rep"],
        "return_reason_code": [
            "Damaged",
            "Wrong Item",
            "Late/Lost",
            "Not Needed",
            "Warranty",
        ],
        "product_id": [1],
        "customer_type": [],
    },
    rules.PRIMARY_KEY: [
        ["ledger_id", "order_line"],
        ["ledger_id", "product_id"],
        ["bill_to_customer_id", "commodity_code", "invoice_date"],
        ["ledger_id", "ship_date"],
    ],
    rules.FORMAT: [
        ["commodity_code", "^[A-Z]{2}[0-9]{3}$"],
        ["customer_price_class", "regex(^(PC|SP)[0-9]+$)"],
        ["bill_to_customer_name", "[a-z]"],
        ["bill_to_customer_name", "[^ ]$"],
        ["ledger_id", "^[0-9]+$"],
    ],
    rules.BUSINESS_RULE: [
        "cost_to_serve = tier_1_cost + tier_2_cost",
        "gross_profit = net_revenue + cogs",
        "invoice_date >= order_date",
        "is_return != 1 OR order_quantity <= 0",
        "system_pricing > 0",
        "net_revenue >",
        "margin > 0",
    ],
    rules.FRESHNESS: {
        "invoice_date": {"start_date": "2023-01-01", "end_date": "2025-03-01"},
        "order_date": {"end_date": "2025-03-30"},
        "loaded_at": {"start_date": "2022-10-01", "end_date": "2025-05-01"},
        "ship_date": {"start_date": "2023-01-01"},
    },
    rules.FOREIGN_KEY: {
        "bill_to_customer_id": "bill_to_accounts",
        "product_id": "product_catalog",
        "commodity_code": "commodity_codes",
        "price_branch_id": "price_branches",
        "price_class_matrix_id": "price_matrix",
    },
}

ORDER_LINE_STRUCTURE_RULES: RuleSet = {
    rule_type: ORDER_LINE_RULES[rule_type]
    for rule_type in (
        rules.REQUIRED_SCORE,
        rules.COLUMN_EXISTENCE,
        rules.TYPES,
        rules.NULLS,
    )
}
