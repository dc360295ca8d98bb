"""The SMTP transport against a stand-in SMTP class (no server is contacted)."""

from __future__ import annotations

import smtplib

from logwatch.sinks import mail


class FakeSMTP:
    """A stand-in for smtplib.SMTP that records what would be sent."""

    sent: list = []
    refuse = False

    def __init__(self, host, port, timeout=None):
        self.host, self.port = host, port

    def __enter__(self):
        return self

    def __exit__(self, *exc):
        return False

    def starttls(self):
        pass

    def login(self, user, password):
        pass

    def send_message(self, msg):
        if FakeSMTP.refuse:
            raise smtplib.SMTPResponseException(451, b"try later")
        FakeSMTP.sent.append(msg)
        return {}


# A made-up digest; the addresses are placeholders.
DIGEST = {"digest_id": "d1", "sender": "alerts@example.com", "recipient": "oncall@example.com",
          "subject": "Log alerts", "headers": {"Message-ID": "<d1@example.com>"},
          "html": "<ul><li>08:00:00WARN:2</li></ul>"}


def test_sends_with_stable_message_id(monkeypatch):
    monkeypatch.setattr(smtplib, "SMTP", FakeSMTP)
    FakeSMTP.sent, FakeSMTP.refuse = [], False
    t = mail.smtp_transport("mail.example.com", user="u", password="p")
    assert t(DIGEST) == ("sent", 250, None)
    msg = FakeSMTP.sent[0]
    assert msg["Message-ID"] == "<d1@example.com>" and msg["To"] == "oncall@example.com"
    assert "08:00:00WARN:2" in msg.get_body(("html",)).get_content()


def test_refusal_is_reported_not_raised(monkeypatch):
    monkeypatch.setattr(smtplib, "SMTP", FakeSMTP)
    FakeSMTP.refuse = True
    assert mail.smtp_transport("mail.example.com")(DIGEST)[:2] == ("failed", 451)
    FakeSMTP.refuse = False


def test_unreachable_server_is_deferred():
    t = mail.smtp_transport("127.0.0.1", port=9, starttls=False)
    status, code, _ = t(DIGEST)
    assert (status, code) == ("deferred", None)
