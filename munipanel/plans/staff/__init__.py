"""End-to-end modelling example on a staff table: attrition classification, salary regression and segmentation."""
