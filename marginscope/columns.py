"""Column groups, table schemas and source system header mappings."""

INDICATOR_COLUMNS = (
    "kosher_indicator",
    "organic_indicator",
    "gmo_indicator",
    "lactose_indicator",
)

# Grain of the invoice reports: customer, product, production and fulfillment attributes.
COMBINATION_KEYS = (
    "l3_customer",
    "product_distance",
    "production_plant",
    "fulfillment_warehouse",
    "product_type",
    *INDICATOR_COLUMNS,
    "brand",
    "packaging",
)

CUSTOMER_PRODUCT_KEYS = ("l3_customer", "product_type")

CUSTOMER_ID = "bill_to_customer_id"

# Grain of the root-cause reports: customer and commodity.
ACCOUNT_KEYS = (
    CUSTOMER_ID,
    "bill_to_customer_name",
    "customer_price_class",
    "customer_type",
    "product_category",
    "commodity_code",
)

WATCHLIST_COLUMNS = (
    "entry_id",
    "user_cred",
    "l3_customer",
    "benchmark_key",
    "alert_level",
    "review_status",
    "remark",
    "saved_on",
)

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(28,2)"

INVOICE_LINES_SCHEMA = f"""
    invoice_line_id bigint, l3_customer string, product_distance string, production_plant string,
    fulfillment_warehouse string, product_type string, kosher_indicator int,
    organic_indicator int, gmo_indicator int, lactose_indicator int, brand string,
    packaging string, distribution_channel string, order_type string, invoice_date date,
    calendar_date date, fiscal_year int, net_revenue {MONEY_TYPE}, order_qty_lbs {MONEY_TYPE},
    tier_1 {MONEY_TYPE}, tier_2 {MONEY_TYPE}, tier_3 {MONEY_TYPE}, tier_4 {MONEY_TYPE}, cost_to_serve {MONEY_TYPE},
    enterprise_profit {MONEY_TYPE}, interplant_freight {MONEY_TYPE}, interplant_handling {MONEY_TYPE},
    ops_non_value {MONEY_TYPE}, ops_filling {MONEY_TYPE}, ops_production {MONEY_TYPE}, ops_receiving {MONEY_TYPE},
    ops_testing {MONEY_TYPE}, loaded_at timestamp_ntz
"""

ORDER_LINES_SCHEMA = f"""
    ledger_id bigint, order_line int, bill_to_customer_id bigint, bill_to_customer_name string,
    customer_price_class string, customer_type string, product_category string,
    commodity_code string, product_id bigint, price_branch_id bigint, outside_sales_id bigint,
    price_class_matrix_id bigint, order_channel string, order_date date, invoice_date date,
    is_return int, return_reason_code string, is_price_override int, order_quantity {MONEY_TYPE},
    net_revenue {MONEY_TYPE}, actual_pricing {MONEY_TYPE}, system_pricing {MONEY_TYPE},
    price_override_cost {MONEY_TYPE}, cogs {MONEY_TYPE}, tier_1_cost_less_cogs {MONEY_TYPE},
    tier_1_cost {MONEY_TYPE}, tier_2_cost {MONEY_TYPE}, tier_3_cost {MONEY_TYPE}, tier_4_cost {MONEY_TYPE},
    cost_to_serve {MONEY_TYPE}, order_handling_cost {MONEY_TYPE}, returns_cost {MONEY_TYPE},
    return_handling_labor_cost {MONEY_TYPE}, return_freight_cost {MONEY_TYPE}, gross_profit {MONEY_TYPE},
    enterprise_profit {MONEY_TYPE}, net_enterprise_profit {MONEY_TYPE}, pricing_pct {MONEY_TYPE},
    weighted_pricing_pct {MONEY_TYPE}, total_order_quantity {MONEY_TYPE}, return_quantity {MONEY_TYPE},
    return_sales {MONEY_TYPE}, loaded_at timestamp_ntz
"""

WATCHLIST_UPLOADS_SCHEMA = f"""
    upload_id bigint, uploaded_at timestamp_ntz, upload_owner string, entry_id bigint,
    user_cred string, l3_customer string, benchmark_key string, alert_level {MONEY_TYPE},
    review_status string, remark string, saved_on date
"""

# Maps invoice export headers to standard column names.
INVOICE_HEADER_MAPPING = {
    "L3 Customer Name": "l3_customer",
    "Product Distance Zone": "product_distance",
    "Primary Production Plant Name": "production_plant",
    "Fulfillment Facility Name": "fulfillment_warehouse",
    "IBP Group 2 Text": "product_type",
    "Kosher Indicator": "kosher_indicator",
    "Organic Indicator": "organic_indicator",
    "Non-GMO Indicator": "gmo_indicator",
    "Lactose Free Indicator": "lactose_indicator",
    "Product Brand Type Text": "brand",
    "Asset Type": "packaging",
    "Distribution Channel Text": "distribution_channel",
    "Order Type - Dairy Cheese": "order_type",
    "Invoice Date": "invoice_date",
    "Calendar Date": "calendar_date",
    "Fiscal Year": "fiscal_year",
    "Net Revenue": "net_revenue",
    "Order Quantity - Pounds": "order_qty_lbs",
    "Tier 1 Total": "tier_1",
    "Tier 2 Total": "tier_2",
    "Tier 3 Total": "tier_3",
    "Tier 4 Total": "tier_4",
    "Cost to Serve": "cost_to_serve",
    "Enterprise Profit": "enterprise_profit",
    "Interplant Freight | Allocation": "interplant_freight",
    "WH Handling - Interplant | Allocation": "interplant_handling",
    "Plant Ops - Non-Value | Allocation": "ops_non_value",
    "Plant Ops - Conversion - Filling & Packaging | Allocation": "ops_filling",
    "Plant Ops - Conversion - Production & Processing | Allocation": "ops_production",
    "Plant Ops - Milk Receiving | Allocation": "ops_receiving",
    "Plant Ops - Testing | Allocation": "ops_testing",
}

# Maps order ledger export headers to ORDER_LINES_SCHEMA columns, then to master data attributes.
ORDER_HEADER_MAPPING = {
    "LedgerID": "ledger_id",
    "InvoiceIDLine": "order_line",
    "BILL TO_CustomerID": "bill_to_customer_id",
    "BILL TO_CustomerName": "bill_to_customer_name",
    "PriceClass": "customer_price_class",
    "CustomerType": "customer_type",
    "ProductType": "product_category",
    "CommodityCode": "commodity_code",
    "ProductID": "product_id",
    "PriceBranchID": "price_branch_id",
    "OutsideSalesID": "outside_sales_id",
    "PriceMatrixID": "price_class_matrix_id",
    "OrderChannel": "order_channel",
    "OrderDate": "order_date",
    "InvoiceDate": "invoice_date",
    "Return?": "is_return",
    "ReturnCodeBroad": "return_reason_code",
    "PriceOverride?": "is_price_override",
    "ShipQty": "order_quantity",
    "Net Revenue": "net_revenue",
    "Price": "actual_pricing",
    "PriceOverridden": "system_pricing",
    "PriceOverrideCost": "price_override_cost",
    "COGS": "cogs",
    "Tier 1 Costs less COGS": "tier_1_cost_less_cogs",
    "Variable Transaction Costs": "tier_1_cost",
    "Semi-Variable Transaction Costs": "tier_2_cost",
    "Semi-Fixed Systemic Costs": "tier_3_cost",
    "Fixed Systemic Costs": "tier_4_cost",
    "Cost to Serve": "cost_to_serve",
    "Handling Ops Labor": "order_handling_cost",
    "Returns": "returns_cost",
    "Return Handling Ops Labor": "return_handling_labor_cost",
    "Return Freight": "return_freight_cost",
    "GrossProift": "gross_profit",
    "Profit Post Tier 2": "enterprise_profit",
    "Enterprise Profit": "net_enterprise_profit",
    "CustomerSegmentSummary": "customer_segment",
    "MarketCategory": "market_category",
    "CustomerSize": "customer_size",
    "CustomerCity": "customer_city",
    "CustomerState": "customer_state",
    "ProductName": "product_name",
    "ParentCommCode": "parent_commodity_code",
    "CommDesc": "commodity_description",
    "PriceBranchGlRegionID": "price_branch_region_id",
    "MatrixSellGroup": "matrix_sell_group",
}
