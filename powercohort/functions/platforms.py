"""Platform classification and the platforms reported as their own segment."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper-cased platform names classified as MOBILE; WEB is its own type, all else OTT.
MOBILE_PLATFORMS = (
    "IPHONE", "IPAD", "ANDROID", "FIRETABLET", "ANDROID-SAMSUNG", "ANDROID_SAMSUNG", "FOR_SAMSUNG", "IOS_WEB", "IOS",
)
WEB_PLATFORM = "WEB"

# Platforms (exact, case-sensitive) that get their own row in a report.
REPORTED_PLATFORMS = (
    "ROKU", "AMAZON", "IPHONE", "IPAD", "ANDROID", "SONY", "PS4", "COMCAST", "VIZIO", "XBOXONE", "SAMSUNG", "COX",
)


def platform_type(platform: str | Column = "platform", mobile=MOBILE_PLATFORMS, web: str = WEB_PLATFORM) -> Column:
    """MOBILE, WEB or OTT from a raw platform string.

    Case is ignored but blanks are not: ``'ipad'`` is MOBILE, ``'IPAD '`` is OTT.
    A NULL platform is OTT.
    """
    up = F.upper(F.col(platform) if isinstance(platform, str) else platform)
    return (
        F.when(up.isin(*mobile), F.lit("MOBILE"))
        .when(up == F.lit(web), F.lit("WEB"))
        .otherwise(F.lit("OTT"))
    )


def is_reported(platform: str | Column = "platform", reported=REPORTED_PLATFORMS) -> Column:
    """True when the platform is exactly one of the reported ones (NULL gives false)."""
    c = F.col(platform) if isinstance(platform, str) else platform
    return F.coalesce(c.isin(*reported), F.lit(False))
