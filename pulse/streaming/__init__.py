"""The report metrics kept current while events stream in."""
