"""Change history across pulls: restated readings and unit register versions."""
