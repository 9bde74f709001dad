"""Localized labels stored in the warehouse. Callers can override the Turkish defaults."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Labels:
    """Labels for months (January first), seasons (winter first) and the two anomaly types."""

    months: tuple[str, ...]
    seasons: tuple[str, str, str, str]
    high: str
    low: str


# Turkish labels for the months, the seasons, "high consumption" and "low consumption".
TURKISH = Labels(
    months=(
        "Ocak",
        "Şubat",
        "Mart",
        "Nisan",
        "Mayıs",
        "Haziran",
        "Temmuz",
        "Ağustos",
        "Eylül",
        "Ekim",
        "Kasım",
        "Aralık",
    ),
    seasons=("Kış", "İlkbahar", "Yaz", "Sonbahar"),
    high="Yüksek Tüketim",
    low="Düşük Tüketim",
)

# Default for faults reported without a status (Turkish for "open").
DEFAULT_FAULT_STATUS = "Açık"
