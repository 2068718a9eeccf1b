"""Study jobs built from the operators: summaries, linkage, exports, audits and checks."""
