"""Skill demand reports. Unlike the skills mart, these normalise case, trim whitespace and deduplicate skill lists."""
