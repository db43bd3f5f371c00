"""Definitions of the tables published by the customer domain."""

from mixlake.sources.lake import PartitionSpec, DataProduct

_IDENTITY_COLUMNS = {
    "cust_code": ("string", "Customer"),
    "no_cli": ("string", "Registered name"),
    "brand_name": ("string", "Trading name"),
}
_ACTIVE_COLUMNS = {"active_flg": ("boolean", "Whether the account is active")}
_TIER_COLUMNS = {"corporative_segmentation": ("string", "Commercial tier")}
_CREDIT_COLUMNS = {
    "available_credit": ("double", "Unused credit"),
    "credit_line": ("double", "Credit granted"),
    "credit_utilization_pct": ("double", "Unused credit as a percentage of the line"),
}

CUSTOMER_SEGMENTS = DataProduct(
    domain="marketing",
    layer="silver",
    name="customer_segments",
    comment="Every customer row with its payment, credit and main segment, potential and sales priority",
    columns={
        **_IDENTITY_COLUMNS,
        **_ACTIVE_COLUMNS,
        **_TIER_COLUMNS,
        "client_type": ("string", "Line of business"),
        "client_nature": ("string", "Legal nature"),
        "client_origin": ("string", "How the customer was won"),
        "customer_behaviour_calification": ("string", "Rating as a payer"),
        "customer_behaviour_ranking": ("int", "Rank as a payer, from 1 to 7"),
        "average_delay": ("double", "Mean days late in paying"),
        **_CREDIT_COLUMNS,
        "segmento_pago": ("string", "Segment by payment delay"),
        "segmento_credito": ("string", "Segment by credit line"),
        "segmento_principal": ("string", "Segment by tier, rating and delay"),
        "potencial_crecimiento": ("string", "Room to grow, by credit and rating"),
        "prioridad_comercial": ("int", "Sales priority, 1 being the highest"),
        "country_name": ("string", "Country"),
        "region_name": ("string", "Region"),
        "zone_name": ("string", "Zone"),
    },
)

ACTIVE_CUSTOMERS = DataProduct(
    domain="marketing",
    layer="silver",
    name="active_customers",
    comment="Directory of the active customers with their credit, tenure, address and contact data",
    columns={
        **_IDENTITY_COLUMNS,
        "client_desc": ("string", "Description"),
        **_ACTIVE_COLUMNS,
        **_CREDIT_COLUMNS,
        "created_ts": ("timestamp_ntz", "When the account was opened"),
        "days_since_creation": ("int", "Days from then to the report date"),
        "country_name": ("string", "Country"),
        "region_name": ("string", "Region"),
        "province_name": ("string", "Province"),
        "district_name": ("string", "District"),
        "zone_name": ("string", "Zone"),
        "client_address": ("string", "Street address"),
        "zip_code": ("string", "Postal code"),
        "client_phone": ("string", "Telephone"),
        "email_id": ("string", "Email address"),
        "file_date": ("date", "Date of the extract"),
    },
)

CUSTOMER_PROFILE = DataProduct(
    domain="marketing",
    layer="gold",
    name="customer_profile",
    comment="Each customer scored and classed by its latest demand and its service, once per serving plant",
    columns={
        "cust_code": _IDENTITY_COLUMNS["cust_code"],
        "brand_name": _IDENTITY_COLUMNS["brand_name"],
        **_TIER_COLUMNS,
        "volumen_pedido_mes": (
            "decimal(20,2)",
            "Cubic metres ordered in the latest month with orders",
        ),
        "tasa_puntualidad_pct": (
            "double",
            "Percentage of the last year's orders that the plant served on time",
        ),
        "zona_principal": ("string", "Where the customer mostly built in that month"),
        "score_operacional": (
            "double",
            "Weighted punctuality, delivered share and share of whole lines",
        ),
        "clasificacion_cliente": ("string", "Class by tier, service and demand"),
        "ultimo_periodo_activo": ("string", "Year of the latest order"),
        "estado_cliente": ("string", "Active, inactive or suspended"),
    },
)

CUSTOMER_HISTORY = DataProduct(
    domain="marketing",
    layer="silver",
    name="customer_history",
    comment="Every version of each customer's tier, credit line and status, with the dates it held",
    columns={
        "cust_code": _IDENTITY_COLUMNS["cust_code"],
        "valid_from": ("date", "First snapshot that showed this version"),
        "valid_to": ("date", "First snapshot that no longer did; null while it holds"),
        **_TIER_COLUMNS,
        "credit_line": _CREDIT_COLUMNS["credit_line"],
        **_ACTIVE_COLUMNS,
        "is_current": ("boolean", "Whether the version still holds"),
    },
    stamp="updated_at",
    partition=PartitionSpec("valid_to"),
)
