"""Column functions shared by the operators: JSON text rules, white space,
UTF-8 repair and seller XML extraction."""
