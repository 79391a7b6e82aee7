"""Visit history jobs: visit selection, date handling, label lookups and reports."""
