"""Models trained on the price history: forecasting, price imputation, product categorisation and price clustering."""
