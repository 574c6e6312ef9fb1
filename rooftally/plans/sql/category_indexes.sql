SELECT property_purpose, column_name, category, frequency, label_index FROM numbered_categories
