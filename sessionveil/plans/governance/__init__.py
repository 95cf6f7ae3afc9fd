"""Budget, parameter tuning and risk reports. These expose exact data and must not be released."""
