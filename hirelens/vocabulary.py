"""Categorical codes used in postings and as mart dimensions."""

# Base currency code. Salaries in this currency need no conversion.
HOME_CURRENCY = "RUR"

# Stored experience codes mapped to their mart column prefixes, from junior to senior.
EXPERIENCE_LEVELS = {
    "noExperience": "no_experience",
    "between1And3": "between_1_and_3",
    "between3And6": "between_3_and_6",
    "moreThan6": "more_than_6",
}

SENIOR_LEVELS = ("between3And6", "moreThan6")

# Stored work schedule codes mapped to their mart column prefixes, in mart column order.
SCHEDULES = {
    "flexible": "flexible",
    "remote": "remote",
    "fullDay": "full_day",
    "shift": "shift",
    "flyInFlyOut": "fly_in_fly_out",
}
