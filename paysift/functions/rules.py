"""Payment row rules as native Spark column expressions.

Each rule is a function from columns to a column, so it runs inside
whole-stage code generation on batch tables and streams alike; no Python
code runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Status names a gateway may send, in canonical form.
KNOWN_STATUSES = ["COMPLETED", "PENDING", "DECLINED", "FAILED", "REFUNDED"]

# Risk boost per payment method, matched exactly.
METHOD_RISK_BOOST = {
    "CREDIT_CARD": "0.5",
    "PAYPAL": "0.3",
    "APPLE_PAY": "0.2",
    "GOOGLE_PAY": "0.2",
}

# A risk score above this marks a payment as likely fraud.
FRAUD_RISK_THRESHOLD = "8.0"
# Statuses and reason codes that mark a failed payment as likely fraud.
FRAUD_STATUSES = ["FAILED", "DECLINED"]
FRAUD_REASONS = ["InsufficientFunds", "ExpiredCard"]

# User-agent fragments, compared lower-cased.
MOBILE_AGENT_MARKERS = ["mobile", "iphone", "android"]
BOT_AGENT_MARKER = "bot"

# Upper bounds (exclusive) of the amount bands; LARGE is everything above.
AMOUNT_BANDS = [("MICRO", 10), ("SMALL", 100), ("MEDIUM", 500)]

# Fixed texts for payment statuses.
STATUS_MESSAGES = {
    "COMPLETED": "All good!",
    "DECLINED": "Payment was declined.",
    "PENDING": "Awaiting further action.",
}
UNKNOWN_STATUS_PREFIX = "Unknown status: "

_EDGE_CONTROLS = r"\A[\x00-\x20]+|[\x00-\x20]+\z"
_IPV4_SHAPE = r"\A[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+\z"
_EMAIL_SHAPE = r"\A([^@]*)@([^@]+)@*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_controls(c: Column | str) -> Column:
    """Remove characters U+0000..U+0020 (spaces, tabs, newlines, controls) at both ends."""
    return F.regexp_replace(_col(c), _EDGE_CONTROLS, "")


def normalize_status(c: Column | str) -> Column:
    """Canonical upper-case status: ' complete ' and 'Completed' become COMPLETED.

    Strips edge controls, lower-cases, maps complete/completed to COMPLETED
    and upper-cases anything else. NULL stays NULL; blank becomes ''.
    """
    lowered = F.lower(strip_controls(c))
    return (F.when(lowered.isin("complete", "completed"), F.lit("COMPLETED"))
            .otherwise(F.upper(lowered)))


def risk_score(amount: Column | str, merchant_risk: Column | str,
               payment_method: Column | str) -> Column:
    """Merchant risk + amount/100 (half-up to cents) + method boost, as DECIMAL(14,2).

    0 when the amount or the merchant risk is NULL. No cap: negative
    amounts lower the score.
    """
    amount, merchant_risk, method = _col(amount), _col(merchant_risk), _col(payment_method)
    boost = F.lit(0).cast("decimal(2,1)")
    for name, value in reversed(list(METHOD_RISK_BOOST.items())):
        boost = F.when(method == name, F.lit(value).cast("decimal(2,1)")).otherwise(boost)
    boost = F.coalesce(boost, F.lit(0).cast("decimal(2,1)"))
    amount_part = F.round(amount.cast("decimal(12,2)") * F.lit("0.01").cast("decimal(2,2)"), 2)
    score = merchant_risk.cast("decimal(3,1)") + amount_part + boost
    return (F.when(amount.isNull() | merchant_risk.isNull(), F.lit(0))
            .otherwise(score).cast("decimal(14,2)"))


def fraud_flag(score: Column | str, status: Column | str, reason_code: Column | str,
               threshold: str | Column = FRAUD_RISK_THRESHOLD) -> Column:
    """Likely fraud: score above ``threshold``, or FAILED/DECLINED for lack of funds or an expired card.

    ``status`` must already be normalized. NULL score or status gives false.
    """
    score, status, reason = _col(score), _col(status), _col(reason_code)
    hit = ((score > F.lit(threshold).cast("decimal(6,2)"))
           | (status.isin(*FRAUD_STATUSES) & reason.isin(*FRAUD_REASONS)))
    return F.when(score.isNull() | status.isNull(), F.lit(False)).otherwise(F.coalesce(hit, F.lit(False)))


def risk_level(merchant_risk: Column | str, flag: Column | str) -> Column:
    """HIGH when the fraud flag is set, else LOW; NULL without a merchant risk."""
    return (F.when(_col(merchant_risk).isNull(), F.lit(None).cast("string"))
            .when(_col(flag), F.lit("HIGH")).otherwise(F.lit("LOW")))


def device_class(user_agent: Column | str) -> Column:
    """MOBILE, BOT or DESKTOP from a user agent, ignoring case; NULL stays NULL."""
    lowered = F.lower(_col(user_agent))
    mobile = None
    for marker in MOBILE_AGENT_MARKERS:
        test = lowered.contains(marker)
        mobile = test if mobile is None else (mobile | test)
    return (F.when(lowered.isNull(), F.lit(None).cast("string"))
            .when(mobile, F.lit("MOBILE"))
            .when(lowered.contains(BOT_AGENT_MARKER), F.lit("BOT"))
            .otherwise(F.lit("DESKTOP")))


def amount_band(amount: Column | str) -> Column:
    """MICRO below 10, SMALL below 100, MEDIUM below 500, else LARGE; NULL stays NULL."""
    amount = _col(amount)
    out = F.when(amount.isNull(), F.lit(None).cast("string"))
    for name, upper in AMOUNT_BANDS:
        out = out.when(amount < upper, F.lit(name))
    return out.otherwise(F.lit("LARGE"))


def mask_value(value: Column | str) -> Column:
    """Mask an IPv4 address or an email; anything else becomes MASKED.

    Four dot-joined runs of ASCII digits keep the first three runs and end in
    XXX. Text of the shape local@domain (trailing @ signs allowed) keeps the
    first character of the local part and the domain: 's***@example.com', or
    '****@example.com' when the local part is at most one character. Nothing
    is trimmed or re-cased. NULL stays NULL.
    """
    v = _col(value)
    local = F.regexp_extract(v, _EMAIL_SHAPE, 1)
    domain = F.regexp_extract(v, _EMAIL_SHAPE, 2)
    email = (F.when(F.length(local) >= 2, F.concat(F.substring(local, 1, 1), F.lit("***@"), domain))
             .otherwise(F.concat(F.lit("****@"), domain)))
    return (F.when(v.isNull(), F.lit(None).cast("string"))
            .when(v.rlike(_IPV4_SHAPE), F.concat(F.substring_index(v, ".", 3), F.lit(".XXX")))
            .when(v.rlike(_EMAIL_SHAPE), email)
            .otherwise(F.lit("MASKED")))


def status_message(status: Column | str) -> Column:
    """Human-readable text for an exact status; 'Unknown status: <status>' otherwise."""
    status = _col(status)
    out = None
    for name, text in STATUS_MESSAGES.items():
        out = (F.when(status == name, F.lit(text)) if out is None
               else out.when(status == name, F.lit(text)))
    return out.otherwise(F.concat(F.lit(UNKNOWN_STATUS_PREFIX), F.coalesce(status, F.lit("null"))))


def lower_text(c: Column | str) -> Column:
    """Locale-independent Unicode lower case (Spark's lower); NULL stays NULL."""
    return F.lower(_col(c))


def derived_attributes(source: Column | str, region: Column | str,
                       merchant_category: Column | str, band: Column | str) -> Column:
    """String map of the derived index fields, leaving out NULL values."""
    pairs = [("source", source), ("region", region),
             ("merchant_category", merchant_category), ("amount_band", band)]
    entries = []
    for key, value in pairs:
        entries += [F.lit(key), _col(value).cast("string")]
    return F.map_filter(F.create_map(*entries), lambda k, v: v.isNotNull())
