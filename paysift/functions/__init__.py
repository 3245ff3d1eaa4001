"""Column expressions: payment rules, time parsing and message encoding."""

from paysift.functions.rules import (
    amount_band, derived_attributes, device_class, fraud_flag, lower_text,
    mask_value, normalize_status, risk_level, risk_score, status_message,
    strip_controls,
)
from paysift.functions.timeparse import parse_amount_text, parse_event_time
from paysift.functions.messages import decode_message, encode_message

__all__ = [
    "amount_band", "derived_attributes", "device_class", "fraud_flag", "lower_text",
    "mask_value", "normalize_status", "risk_level", "risk_score", "status_message",
    "strip_controls", "parse_amount_text", "parse_event_time", "decode_message",
    "encode_message",
]
