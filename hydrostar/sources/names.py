"""Localized table and column names for databases and SQL that use non-English identifiers."""

# Turkish names of the eleven tables and their columns, in declaration order.
TURKISH_NAMES = {
    "neighborhood": "mahalle",
    "subscriber": "abone",
    "meter": "sayac",
    "reading": "sayac_okuma",
    "fault": "ariza",
    "dim_neighborhood": "dim_mahalle",
    "dim_subscriber": "dim_abone",
    "dim_date": "dim_zaman",
    "fact_consumption": "fact_su_tuketimi",
    "fact_fault": "fact_ariza",
    "anomaly": "anomali_kayitlari",
    "neighborhood_id": "mahalle_id",
    "neighborhood_name": "mahalle_adi",
    "district": "ilce",
    "subscriber_id": "abone_id",
    "full_name": "ad_soyad",
    "address": "adres",
    "tariff": "tarife_tipi",
    "subscribed_on": "abonelik_tarihi",
    "phone": "telefon",
    "meter_id": "sayac_id",
    "meter_type": "sayac_tipi",
    "installed_on": "kurulum_tarihi",
    "reading_id": "okuma_id",
    "read_on": "okuma_tarihi",
    "register_value": "okuma_degeri",
    "consumption": "tuketim_miktari",
    "fault_id": "ariza_id",
    "fault_type": "ariza_tipi",
    "started_at": "baslangic_tarihi",
    "ended_at": "bitis_tarihi",
    "status": "durum",
    "description": "aciklama",
    "subscription_year": "abonelik_yili",
    "date_id": "tarih_id",
    "date": "tarih",
    "year": "yil",
    "month": "ay",
    "month_name": "ay_adi",
    "quarter": "ceyrek",
    "season": "mevsim",
    "duration_hours": "ariza_suresi_saat",
    "anomaly_id": "anomali_id",
    "subscriber_mean": "abone_ortalama",
    "subscriber_stddev": "abone_std_sapma",
    "z_score": "z_skoru",
    "anomaly_type": "anomali_tipi",
    "detected_at": "tespit_tarihi",
}

NAMES_BY_LANGUAGE = {"en": {}, "tr": TURKISH_NAMES}
