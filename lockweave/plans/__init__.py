"""Query plan utilities shared by the operators: checkpoints, skew-aware joins and ordered scans."""
