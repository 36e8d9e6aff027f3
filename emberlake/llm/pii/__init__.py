"""Detection and redaction of personally identifiable information (PII).

`strict` matches formats that are always redacted. `candidates` generates a broader set of possibly
overlapping spans and extracts format and context features. `redaction` classifies them with the
gradient-boosted trees in `boosting`, trained on annotated texts or synthetic data from `planted`.
"""
