"""Enrolment coverage and eligibility for coverage notification letters."""
