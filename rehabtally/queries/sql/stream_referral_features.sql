@referral_features
