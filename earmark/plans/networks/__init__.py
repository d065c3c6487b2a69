"""Graph analysis of transitive relationships among employees and among accounts."""
