"""The loan default model: training data, fitting, validation, explanation and calibration."""
