"""URL filtering by rules and a blocklist, using only built-in DataFrame functions."""

from orderhouse.llm.urls.filtering import Rule, canonical_url, judge_urls

__all__ = ["Rule", "canonical_url", "judge_urls"]
