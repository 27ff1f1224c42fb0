"""Spark jobs for country development indicators and household poverty surveys.

Reads the wide indicator export, the survey-estimate export, the revision
feed and indicator metadata; builds entity tables and two analytical tables
(country_indicators, poverty_surveys); answers analytical questions over them.
"""
