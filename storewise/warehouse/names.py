"""Tenant and namespace names.  Tenant ids become parts of identifiers and SQL
literals, so they are validated before any use."""

from __future__ import annotations

import re

_TENANT = re.compile(r"^[a-z0-9_]+$")


def validate_tenant(tenant: str) -> str:
    """Return ``tenant`` if it is lower-case letters, digits and underscores only."""
    if not isinstance(tenant, str) or not _TENANT.match(tenant):
        raise ValueError(f"invalid tenant name {tenant!r}: use lower-case letters, digits, _")
    return tenant


def raw_namespace(tenant: str) -> str:
    return f"raw_{validate_tenant(tenant)}"


def staging_namespace(tenant: str) -> str:
    return f"{validate_tenant(tenant)}_core"


def analytics_namespace(tenant: str) -> str:
    return f"{validate_tenant(tenant)}_analytics"


def namespace_for(layer: str, tenant: str) -> str:
    return {"staging": staging_namespace, "intermediate": analytics_namespace,
            "analytics": analytics_namespace}[layer](tenant)
