"""Regex rules for detecting credentials."""

import hashlib
import re
from collections.abc import Iterator
from dataclasses import astuple, dataclass


@dataclass(frozen=True)
class SecretRule:
    """Reports leftmost ``pattern`` matches whose secret (``group``) meets ``min_length``."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """Version derived from a hash of the rule's fields, so it never needs a manual bump."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"

    def find(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(start, end, secret_start, secret_end)`` for each match."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            start, end = match.span(self.group)
            if end - start >= self.min_length:
                yield *match.span(), start, end


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f][0-9a-f]{23,}"),
)

# The base rules plus the published formats of other common credentials.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[\sA-Za-z0-9+/=]+-----END [A-Z ]{0,20}KEY-----",
    ),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"AIza[\w-]{35}"),
    SecretRule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"Bearer +([\w.~+/=-]+)", group=1, min_length=20),
    SecretRule("url_password", r"://[^\s/:@]+:([^\s/@\[]+)@", group=1),
)
