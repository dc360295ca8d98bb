"""An SMTP transport for digest delivery.

`smtp_transport` returns a picklable callable for
`logwatch.plans.digests.send_pending`.  Each call sends one digest as an
HTML message over SMTP with STARTTLS and login, carrying the digest's
headers (including its stable Message-ID), and reports the outcome instead
of raising: ('sent', 250, None), ('failed', code, error) for a refusal, or
('deferred', None, error) when no server answered.  Host, port and
credentials always come from the caller.
"""

from __future__ import annotations

import smtplib
from dataclasses import dataclass
from email.message import EmailMessage


@dataclass(frozen=True)
class SmtpTransport:
    host: str
    port: int = 587
    user: str | None = None
    password: str | None = None
    timeout_s: float = 30.0
    starttls: bool = True

    def message(self, digest: dict) -> EmailMessage:
        msg = EmailMessage()
        msg["From"] = digest["sender"]
        msg["To"] = digest["recipient"]
        msg["Subject"] = digest["subject"]
        headers = digest.get("headers") or {}
        for name, value in (headers.items() if isinstance(headers, dict) else headers):
            if name not in msg:
                msg[name] = value
        msg.set_content("This digest is HTML.")
        msg.add_alternative(digest["html"], subtype="html")
        return msg

    def __call__(self, digest: dict) -> tuple[str, int | None, str | None]:
        msg = self.message(digest)
        try:
            with smtplib.SMTP(self.host, self.port, timeout=self.timeout_s) as smtp:
                if self.starttls:
                    smtp.starttls()
                if self.user:
                    smtp.login(self.user, self.password or "")
                refused = smtp.send_message(msg)
        except smtplib.SMTPResponseException as e:
            return "failed", int(e.smtp_code), str(e.smtp_error)
        except smtplib.SMTPRecipientsRefused as e:
            code, text = next(iter(e.recipients.values()))
            return "failed", int(code), str(text)
        except (OSError, smtplib.SMTPException) as e:
            return "deferred", None, str(e)
        if refused:
            code, text = next(iter(refused.values()))
            return "failed", int(code), str(text)
        return "sent", 250, None


def smtp_transport(host: str, port: int = 587, user: str | None = None,
                   password: str | None = None, starttls: bool = True) -> SmtpTransport:
    return SmtpTransport(host, port, user, password, starttls=starttls)
